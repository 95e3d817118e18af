"""Joins for large tables whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tillhouse.functions.sql import quoted_names, named_columns, quoted
from tillhouse.session import shuffle_partitions

ROWS_PER_SALT = 20_000
SALTS_PER_PARTITION = 8
# Caps the broadcast list of hot keys. Any key beyond the cap has under 1/10,000 of the rows and
# is joined without salting.
MAX_SALTED_KEYS = 10_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and projected columns. Filters don't lower it."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    condition: str = "true",
    census: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that keeps ``facts`` balanced across tasks.

    A small dimension is broadcast. Otherwise the fact rows of each hot key, including null, are salted with
    a hash of the ``spread_by`` columns, and only those keys' dimension rows are replicated.
    Hot keys are detected in ``census``, which defaults to ``facts``. It affects only the plan, so any cheaper
    DataFrame with the same hot keys works, such as the raw rows the facts are derived from.
    """
    key = [on] if isinstance(on, str) else list(on)
    dimension_aliases = {column: f"_their_{column}" for column in key}
    predicates = [
        f"{quoted(column)} = {quoted(alias)}"
        for column, alias in dimension_aliases.items()
    ]
    if fits_broadcast(dimension):
        dimension = broadcast(dimension)
    else:
        hot_keys = _find_hot_keys(facts if census is None else census, key)
        facts = _with_salt(
            facts,
            hot_keys,
            key,
            f"pmod(xxhash64({quoted_names(spread_by)}), coalesce(_salts, 1))",
        )
        dimension = _with_salt(
            dimension, hot_keys, key, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        dimension_aliases["_salt"] = "_their_salt"
        predicates.append("_salt = _their_salt")
    join_condition = expr(" and ".join([*predicates, f"({condition})"]))
    return facts.join(
        dimension.withColumnsRenamed(dimension_aliases), join_condition, how
    ).drop("_salt", *dimension_aliases.values())


def star_join(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Apply ``skew_aware_join`` to several dimensions, given as a mapping from join column to dimension."""
    joined = facts
    for column, dimension in dimensions.items():
        joined = skew_aware_join(
            joined, dimension, column, spread_by, how, census=facts
        )
    return joined


def _find_hot_keys(census: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent keys and their salt counts, capped at a few salts per shuffle partition."""
    hot_keys = (
        census.groupBy(*key)
        .agg(*named_columns(_rows="count(*)"))
        .filter(f"_rows > {ROWS_PER_SALT}")
    )
    top_keys = hot_keys.orderBy(desc("_rows"), *key).limit(MAX_SALTED_KEYS)
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(census.sparkSession)
    num_salts = f"least(ceil(_rows / {ROWS_PER_SALT}), {max_salts})"
    return top_keys.selectExpr(
        f"struct({quoted_names(key)}) as _busy_key", f"{num_salts} as _salts"
    )


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str], salt_expr: str
) -> DataFrame:
    joined = rows.join(
        broadcast(hot_keys), expr(f"struct({quoted_names(key)}) = _busy_key"), "left"
    )
    return joined.selectExpr(*map(quoted, rows.columns), f"{salt_expr} as _salt")
