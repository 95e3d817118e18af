"""Build slowly changing dimension (SCD) Type 2 row versions from full extracts of a table.

A key without an open version gets a new one. A change in a tracked column closes the open version and opens
another. A missing or rejected key is closed; if it reappears, its history has a gap. A version keeps the values of
the load that opened it, so its untracked columns can go stale.

These functions represent a version as its key, ``ROW_STRUCT``, ``valid_from``, ``valid_to`` and
``end_reason`` ('changed' or 'deleted'). A null ``ROW_STRUCT`` marks a key with conflicting rows in the load dated
``valid_from``. It is passed downstream with its ``CONFLICTS``, so that quarantining needs no separate scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, expr

from tillhouse.functions.dates import next_load_date
from tillhouse.functions.keys import is_complete_key
from tillhouse.functions.sql import date_literal, quoted_names, named_columns, quoted
from tillhouse.operators.screening import CONFLICTS, ROW_STRUCT, collapse_by_key
from tillhouse.tables import LOAD_DATE, SourceTable

VALIDITY_COLUMNS = ("valid_from", "valid_to", "end_reason")
VALIDITY_DDL = "valid_from date, valid_to date, end_reason string"


def valid_on(date_expr: str) -> str:
    return (
        f"(valid_from <= {date_expr} and (valid_to is null or valid_to > {date_expr}))"
    )


def with_open_validity(df: DataFrame, valid_from: date | None) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{date_literal(valid_from)} as valid_from",
        "cast(null as date) as valid_to",
        "cast(null as string) as end_reason",
    )


def find_keys_to_merge(
    load_df: DataFrame,
    open_versions: DataFrame | None,
    table: SourceTable,
    observation: Observation,
) -> DataFrame:
    """Return a load's duplicate and null keys and, given ``open_versions``, its inserted, updated and deleted keys.

    Only keys are shuffled, each with a 64-bit hash of its tracked columns, which must not be nested. Hashes are only
    compared within a key, so the probability of missing a change is 2 ** -64 regardless of table size.
    Once the result is written, ``observation`` holds the ``found`` and ``compared`` key counts.
    """
    if open_versions is None:
        compared_df = load_df.groupBy(*table.key).agg(
            *named_columns(_settled="count(*) = 1")
        )
    else:
        # Spark's hash skips nulls, so hash a null indicator along with each value.
        hash_inputs = (
            f"isnull({name}), {name}"
            for name in map(quoted, table.tracked or table.columns)
        )
        row_hash = f"xxhash64({', '.join(hash_inputs)})"
        load_hashes = load_df.select(*table.key, *named_columns(_mark=row_hash))
        all_hashes = load_hashes.unionByName(
            open_versions.select(*table.key, *named_columns(_mark=f"~{row_hash}"))
        )
        # Stored hashes are inverted so that an unchanged row XORs to -1, while two duplicates of a new row XOR to 0.
        compared_df = all_hashes.groupBy(*table.key).agg(
            *named_columns(_settled="count(*) = 2 and bit_xor(_mark) = -1")
        )
    needs_merge = f"not (_settled and {is_complete_key(table.key)})"
    metrics = named_columns(found=f"count_if({needs_merge})", compared="count(*)")
    return (
        compared_df.observe(observation, *metrics)
        .filter(needs_merge)
        .select(*table.key)
    )


def build_versions(
    extracts: DataFrame, table: SourceTable, load_dates: Sequence[date]
) -> DataFrame:
    """Build versions from the given loads, assuming no prior history. ``load_dates`` must be in ascending order."""
    if len(load_dates) <= 1:
        return with_open_validity(
            collapse_by_key(extracts.drop(LOAD_DATE), table.key),
            load_dates[0] if load_dates else None,
        )

    # Deduplication leaves one row per key and load, so window partition size is bounded by the number of loads.
    key_window = f"over (partition by {quoted_names(table.key)} order by {LOAD_DATE})"
    adjacent_df = (
        collapse_by_key(extracts, [*table.key, LOAD_DATE])
        .selectExpr("*", f"{next_load_date(load_dates)} as _next_load")
        .selectExpr(
            "*",
            f"if(lag(_next_load) {key_window} = {LOAD_DATE}, lag({ROW_STRUCT}) {key_window}, null) as _before",
            f"if(lead({LOAD_DATE}) {key_window} = _next_load, lead({ROW_STRUCT}) {key_window}, null) as _after",
        )
    )
    version_boundaries = adjacent_df.selectExpr(
        "* except (_before, _after)",
        f"not {_unchanged_predicate(table, '_before', ROW_STRUCT)} as _starts",
        f"not {_unchanged_predicate(table, ROW_STRUCT, '_after')} as _ends",
        "case when _after is not null then 'changed' when _next_load is not null then 'deleted' end as _why",
    ).filter("_starts or _ends")
    versions = version_boundaries.selectExpr(
        "*",
        f"{LOAD_DATE} as valid_from",
        f"if(_ends, _next_load, lead(_next_load) {key_window}) as valid_to",
        f"if(_ends, _why, lead(_why) {key_window}) as end_reason",
    )
    return versions.filter("_starts").select(
        *table.key, ROW_STRUCT, CONFLICTS, *VALIDITY_COLUMNS
    )


def merge_versions(
    open_versions: DataFrame,
    incoming_df: DataFrame,
    table: SourceTable,
    start_date: date,
    renew_all: bool = False,
) -> DataFrame:
    """Merge stored open versions with the incoming versions built from the loads starting on ``start_date``.

    Returns each stored version, carried forward or closed, plus the incoming versions that are new or changed.
    ``incoming_df`` is already partitioned by key, so at most the stored side is shuffled.
    """
    stored_df = open_versions.selectExpr(
        *(f"{quoted(column)} as _key{i}" for i, column in enumerate(table.key)),
        f"struct({quoted_names(table.attributes)}) as _stored",
        "valid_from as _since",
    )
    keys_match = " and ".join(
        f"{quoted(column)} = _key{i}" for i, column in enumerate(table.key)
    )
    start_date_sql = date_literal(start_date)
    joined_df = incoming_df.join(
        stored_df,
        expr(
            f"{keys_match} and valid_from = {start_date_sql} and {ROW_STRUCT} is not null"
        ),
        "full_outer",
    ).selectExpr(
        "*",
        f"{'false' if renew_all else _unchanged_predicate(table, '_stored', ROW_STRUCT)} as _goes_on",
    )

    end_reason_expr = (
        f"if(_goes_on, end_reason, if({ROW_STRUCT} is null, 'deleted', 'changed'))"
    )
    stored_exprs = f"_stored, null, _since, if(_goes_on, valid_to, {start_date_sql}), {end_reason_expr}"
    incoming_exprs = f"{ROW_STRUCT}, {CONFLICTS}, if(_goes_on, null, valid_from), valid_to, end_reason"
    return joined_df.selectExpr(
        *(
            f"coalesce({quoted(name)}, _key{i}) as {quoted(name)}"
            for i, name in enumerate(table.key)
        ),
        f"stack(2, {stored_exprs}, {incoming_exprs}) as ({ROW_STRUCT}, {CONFLICTS}, {quoted_names(VALIDITY_COLUMNS)})",
    ).filter("valid_from is not null")


def backfill_load(
    stored_df: DataFrame,
    extracts: DataFrame,
    table: SourceTable,
    late_date: date,
    next_date: date,
) -> DataFrame:
    """Recompute the stored versions as if the load of ``late_date`` had arrived before that of ``next_date``.

    Both loads are replayed from ``extracts`` on top of the preceding state. Versions still open after the replay
    take their ``valid_to`` and ``end_reason`` from the stored versions.
    """
    late_date_sql = date_literal(late_date)
    next_date_sql = date_literal(next_date)
    incoming_df = build_versions(extracts, table, [late_date, next_date]).filter(
        f"{ROW_STRUCT} is not null or valid_from = {late_date_sql}"
    )
    version_ends = stored_df.filter(valid_on(next_date_sql)).selectExpr(
        *table.key, "valid_to as _to", "end_reason as _why"
    )
    replayed_df = (
        merge_versions(
            stored_df.filter(valid_on(late_date_sql)), incoming_df, table, late_date
        )
        .join(version_ends, list(table.key), "left")
        .withColumns(
            {
                "valid_to": coalesce("valid_to", "_to"),
                "end_reason": coalesce("end_reason", "_why"),
            }
        )
        .drop("_to", "_why")
    )
    unaffected_df = stored_df.filter(
        f"valid_to < {late_date_sql} or valid_from > {next_date_sql}"
    ).selectExpr(
        *table.key,
        f"struct({quoted_names(table.attributes)}) as {ROW_STRUCT}",
        *VALIDITY_COLUMNS,
    )
    return replayed_df.unionByName(unaffected_df, allowMissingColumns=True)


def source_column_exprs(table: SourceTable) -> list[str]:
    """Return expressions that unpack a version into the table's columns, in schema order."""
    return [
        quoted(name) if name in table.key else f"{ROW_STRUCT}.{quoted(name)}"
        for name in table.columns
    ]


def _unchanged_predicate(table: SourceTable, old_row: str, new_row: str) -> str:
    if table.tracked is None:
        return f"coalesce({old_row} = {new_row}, false)"
    tracked_equal = " and ".join(
        f"{old_row}.{quoted(name)} <=> {new_row}.{quoted(name)}"
        for name in table.tracked
    )
    return f"({old_row} is not null and {new_row} is not null and {tracked_equal})"
