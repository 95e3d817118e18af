"""Partition ordered rows into shards, minimizing the size of the largest shard.

Each group gets start and end offsets from the running total of group sizes. A capacity is feasible if greedily filling
each shard up to the last group boundary that fits covers all groups. Feasibility is monotonic in capacity, so binary
search finds the minimum. Everything runs as DataFrame operations; only capacities and cut points reach the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tillhouse.functions.sql import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import with_running_total
from tillhouse.storage.scratch import materialize

# Each pass evaluates every capacity that this many binary search steps could visit. This limits the broadcast
# table of greedy fill states to 2 ** 12 + 1 rows.
BISECTIONS_PER_PASS = 12
# Offsets are split into this many range buckets so that looking up the group at an offset is an equi-join.
NUM_RANGE_BUCKETS = 1 << 14
STEPS_PER_PLAN = 8


class _GroupLayout(NamedTuple):
    """The ``start`` and ``end`` offsets of all ``groups``, their ``total`` size and the ``largest`` group size."""

    groups: DataFrame
    total: int
    largest: int


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, sort_key: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a gapless, zero-based ``slot`` within it, ordered by group and then ``sort_key``.

    Rows with the same ``group_key`` stay together. Groups are ordered by their minimum ``sort_key``, and each shard
    holds consecutive groups. The largest shard is minimal among all such partitionings. Earlier shards are filled
    first, so an oversized group or too few groups leaves the last shards small or empty.

    A null or negative ``size`` counts as 0, null group keys form one group, and a null ``sort_key`` sorts first.
    Duplicate rows each get a slot, and empty input gives empty output. Existing ``shard`` and ``slot`` columns are
    replaced. The search scans a two-column table of groups once per shard per pass, so it suits up to a few hundred
    shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = materialize(
        df.select(
            struct("*").alias("row"),
            greatest(size.cast("long"), lit(0)).alias("size"),
            struct(group_key.alias("value")).alias("grouping"),
            sort_key.alias("place"),
        )
    )
    layout = _compute_group_layout(keyed_df)
    capacity = _find_min_capacity(layout, num_shards)
    ((cuts,),) = (
        _fill_shards_greedily(layout, range(capacity, capacity + 1), num_shards)
        .select("cuts")
        .collect()
    )
    prior_cuts = F.filter(
        lit(cuts).cast("array<long>"),
        lambda cut: (cut <= col("start")) & (cut < layout.total),
    )
    group_shards_df = layout.groups.select(
        "grouping", "group_number", F.size(prior_cuts).alias("shard")
    )
    sharded_df = materialize(
        skew_aware_join(keyed_df, group_shards_df, "grouping", ["place"]).drop(
            "grouping"
        )
    )
    numbered_df = with_running_total(
        sharded_df, "shard", ["group_number", "place"], "size"
    )
    input_columns = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return numbered_df.select(
        *input_columns, "shard", (col("position") - 1).cast("long").alias("slot")
    )


def document_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes, plus one for a trailing newline. Null is treated as empty."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def text_group() -> Column:
    """Return the SHA-256 hash of ``text`` as a group key. Null is treated as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write Parquet to the new directory ``path``, partitioned by ``shard``, keeping identical texts together."""
    sharded_df = assign_shards(
        documents, num_shards, document_size(), text_group(), col("doc_id")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_group_layout(keyed_df: DataFrame) -> _GroupLayout:
    sizes_df = materialize(
        keyed_df.groupBy("grouping").agg(
            *named_columns(size="sum(size)", place="min(place)", line="0")
        )
    )
    groups_df = materialize(
        with_running_total(sizes_df, "line", ["place"], "size").selectExpr(
            "grouping",
            "position as group_number",
            "running_total - size as start",
            "running_total as end",
        )
    )
    return _GroupLayout(
        groups_df,
        *groups_df.selectExpr(
            "coalesce(max(end), 0)", "coalesce(max(end - start), 0)"
        ).first(),
    )


def _find_min_capacity(layout: _GroupLayout, num_shards: int) -> int:
    """Find the minimum feasible capacity: at least the mean shard size and the largest group, at most their sum."""
    mean_size = -(-layout.total // num_shards)
    low = max(mean_size, layout.largest)
    high = mean_size + layout.largest
    while low < high:
        stride = -(-(high - low) // 2**BISECTIONS_PER_PASS)
        states_df = _fill_shards_greedily(
            layout, range(high, low - 1, -stride), num_shards
        )
        (high,) = (
            states_df.filter(col("reached") + col("capacity") >= layout.total)
            .agg(F.min("capacity"))
            .first()
        )
        low = max(low, high - stride + 1)
    return high


def _fill_shards_greedily(
    layout: _GroupLayout, capacities: range, num_shards: int
) -> DataFrame:
    """Fill all but the last shard for each ``capacity``, returning the ``cuts`` and the offset ``reached``."""
    spark = layout.groups.sparkSession
    bucket_width = layout.total // NUM_RANGE_BUCKETS + 1
    sentinel_df = spark.range(
        layout.total, layout.total + 1, numPartitions=1
    ).selectExpr("id as start", "id + 1 as end")
    bucketed_df = (
        layout.groups.select("start", "end")
        .filter("end > start")
        .union(sentinel_df)
        .withColumn(
            "stretch",
            expr(
                f"explode(sequence(start div {bucket_width}, (end - 1) div {bucket_width}))"
            ),
        )
    )
    limit = f"least(reached + capacity, {layout.total})"
    join_condition = expr(
        f"stretch = {limit} div {bucket_width} and start <= {limit} and {limit} < end"
    )
    states_df = spark.range(
        capacities.start, capacities.stop, capacities.step, numPartitions=1
    ).selectExpr(
        "id as capacity", "0L as reached", "cast(array() as array<long>) as cuts"
    )
    for step in range(1, num_shards):
        states_df = bucketed_df.join(broadcast(states_df), join_condition).selectExpr(
            "capacity", "start as reached", "array_append(cuts, start) as cuts"
        )
        if step % STEPS_PER_PLAN == 0:
            states_df = materialize(states_df)
    return states_df
