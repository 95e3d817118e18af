"""Exact ranks and running totals without sorting a whole table, or a whole key, in one task.

Rows are range-partitioned into buckets by sort order. Each bucket is processed independently, then adjusted using
an offset table with one row per bucket. Boundaries come from a sample, but they affect only bucket balance,
never the result. Both operators read their input several times, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, lit
from pyspark.sql.types import ArrayType

from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import shuffle_partitions

# Caps the size of the broadcast bucket offset tables.
MAX_BOUNDARIES = 10_000
BOUNDARIES_PER_PARTITION = 4
SAMPLES_PER_BOUNDARY = 20


class _RangeBoundaries(NamedTuple):
    """At most ``count`` ascending boundary ``points`` for the sort expression ``value``."""

    value: str
    points: Column
    count: int

    def place(self, rows: DataFrame) -> DataFrame:
        """Add ``_value``, ``_cuts`` (the boundaries) and ``_below`` (how many are below the value, by binary search)."""
        strides = ", ".join(
            str(2**power) for power in reversed(range(self.count.bit_length()))
        )
        search_step = (
            "if(get(_cuts, passed + stride - 1) < _value, passed + stride, passed)"
        )
        return rows.withColumns(
            {"_value": expr(self.value), "_cuts": self.points}
        ).selectExpr(
            "*",
            f"aggregate(array({strides}), 0, (passed, stride) -> {search_step}) as _below",
        )


def with_ranks(
    rows: DataFrame,
    rankings: Mapping[str, str],
    row_id: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add descending ranks, given as a mapping from output column to the numeric expression to rank.

    A rank is 1 plus the number of rows strictly ahead; nulls sort last and tie. Also adds ``ranked_rows``,
    the number of rows in the ranking. ``partition_by`` names non-null columns that partition the rankings.
    """
    ranked = rows
    for rank_column, boundaries in zip(
        rankings, _compute_range_boundaries(rows, *rankings.values()), strict=True
    ):
        bucketed = _assign_range_buckets(ranked.drop("ranked_rows"), boundaries)
        offsets = _compute_bucket_offsets(
            _assign_range_buckets(rows, boundaries), partition_by
        )
        if partition_by:
            with_offsets = skew_aware_join(
                bucketed, offsets, [*partition_by, "_slice"], [row_id], "left"
            )
        else:
            with_offsets = bucketed.join(broadcast(offsets), "_slice", "left")
        # A frequent value becomes a boundary. Its rows all tie, so they can be salted across tasks.
        tie_salt = f"if(_slice & 1 = 1, xxhash64({row_id}), 0)"
        bucket_window = f"partition by {quoted_names([*partition_by, '_slice'])}, {tie_salt} order by _value desc"
        ranked = with_offsets.selectExpr(
            "* except (_value, _slice, _ahead)",
            f"_ahead + rank() over ({bucket_window}) as {rank_column}",
        )
    return ranked


def with_running_total(
    rows: DataFrame, key: str, order_by: Sequence[str], amount: str
) -> DataFrame:
    """Compute a running total per key, sorted by ``order_by``, which must be non-null and unique within the key.

    Adds a 1-based ``position``, the ``running_total`` of ``amount``, and ``previous``: the first sort
    column of the preceding row. Only a key that contains a boundary can span buckets, so the offset table
    has at most two rows per boundary.
    """
    (boundaries,) = _compute_range_boundaries(
        rows, f"struct({quoted_names([key, *order_by])})"
    )
    bucketed = boundaries.place(rows)
    boundary_key_totals = (
        bucketed.filter(
            f"{key} in (get(_cuts, _below - 1).{key}, get(_cuts, _below).{key})"
        )
        .groupBy(key, "_below")
        .agg(
            *named_columns(
                _rows="count(*)", _total=f"sum({amount})", _last=f"max({order_by[0]})"
            )
        )
    )
    preceding_window = f"over (partition by {key} order by _below rows between unbounded preceding and 1 preceding)"
    offsets = boundary_key_totals.select(
        key,
        "_below",
        *named_columns(
            _rows=f"sum(_rows) {preceding_window}",
            _total=f"sum(_total) {preceding_window}",
            _last=f"max(_last) {preceding_window}",
        ),
    )
    bucket_window = f"partition by {key}, _below order by {quoted_names(order_by)}"
    return bucketed.join(broadcast(offsets), [key, "_below"], "left").select(
        *rows.columns,
        *named_columns(
            position=f"coalesce(_rows, 0) + row_number() over ({bucket_window})",
            running_total=f"coalesce(_total, 0) + sum({amount}) over ({bucket_window} rows unbounded preceding)",
            previous=f"coalesce(lag({order_by[0]}) over ({bucket_window}), _last)",
        ),
    )


def _compute_range_boundaries(
    rows: DataFrame, *sort_exprs: str
) -> list[_RangeBoundaries]:
    """Compute range boundaries per expression as literals, so bucketing is deterministic across passes and task retries."""
    num_boundaries = min(
        BOUNDARIES_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_BOUNDARIES
    )
    samples = rows.sample(
        min(1.0, num_boundaries * SAMPLES_PER_BOUNDARY / max(rows.count(), 1)), seed=1
    )
    samples = samples.selectExpr(
        *(f"{sort_expr} as drawn_{index}" for index, sort_expr in enumerate(sort_exprs))
    )
    sorted_samples = samples.selectExpr(
        *(f"sort_array(collect_list({name})) as {name}" for name in samples.columns)
    )

    def quantiles_expr(name: str) -> str:
        return f"transform(sequence(1L, {num_boundaries}), cut -> get({name}, int(size({name}) * cut div {num_boundaries + 1})))"

    boundaries_json = sorted_samples.selectExpr(
        *(f"to_json(array_compact({quantiles_expr(name)}))" for name in samples.columns)
    ).first()
    return [
        _RangeBoundaries(
            sort_expr, from_json(lit(points), ArrayType(field.dataType)), num_boundaries
        )
        for sort_expr, points, field in zip(
            sort_exprs, boundaries_json, samples.schema, strict=True
        )
    ]


def _assign_range_buckets(rows: DataFrame, boundaries: _RangeBoundaries) -> DataFrame:
    """Add a bucket ID, ``_slice``. Even buckets lie between boundaries; odd ones hold a single boundary value or null."""
    bucket_id = (
        "if(_value is null, -1, 2 * _below + int(get(_cuts, _below) <=> _value))"
    )
    return boundaries.place(rows).selectExpr(
        "* except (_cuts, _below)", f"{bucket_id} as _slice"
    )


def _compute_bucket_offsets(
    bucketed: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Count the rows ahead of each bucket and in its whole ranking. Windows hold at most two rows per boundary."""
    partition_clause = (
        f"partition by {quoted_names(partition_by)}" if partition_by else ""
    )
    bucket_sizes = bucketed.groupBy(*partition_by, "_slice").count()
    offset = f"sum(count) over ({partition_clause} order by _slice desc) - count"
    return bucket_sizes.select(
        *partition_by,
        "_slice",
        *named_columns(
            _ahead=offset, ranked_rows=f"sum(count) over ({partition_clause})"
        ),
    )
