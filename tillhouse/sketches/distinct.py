"""Approximate distinct counts using HyperLogLog (HLL) sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ORDER_MONTH
from tillhouse.functions.sql import named_columns, quoted, string_array, text_literal
from tillhouse.inputs import read_current_rows, read_all_raw_loads
from tillhouse.sketches.lanes import group_by_load_and_shard
from tillhouse.storage.frames import union_with_table_name
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import LOAD_DATE

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
HLL_PRECISION = 14
BUYER_LEVELS = ("store_month", "store", "month", "total")


def buyer_summaries(sales: DataFrame) -> DataFrame:
    """Compute the line count and an HLL sketch of buyers for each store and month."""
    return (
        sales.filter(
            "customer_key is not null and store_key is not null and order_date is not null"
        )
        .groupBy("store_key", *named_columns(order_month=ORDER_MONTH))
        .agg(
            *named_columns(
                lines="count(*)",
                buyers=f"hll_sketch_agg(customer_key, {HLL_PRECISION})",
            )
        )
    )


def estimate_distinct_buyers(summaries: DataFrame) -> DataFrame:
    """Merge the summary sketches to estimate distinct buyers per store and month, per store, per month and overall."""
    estimates = summaries.cube("store_key", "order_month").agg(
        *named_columns(
            level_name=f"{string_array(BUYER_LEVELS)}[int(grouping_id())]",
            line_count="sum(lines)",
            buyer_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )
    return estimates.select(
        "level_name", "store_key", "order_month", "line_count", "buyer_estimate"
    )


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a sketch per store and month, then estimate distinct buyers at every level from those sketches.

    A buyer active in multiple stores or months is counted once at coarser levels. Line counts are exact.
    """
    summary_table = VersionedTable(create_scratch_folder(spark, "buyer-summaries"))
    summary_table.replace(
        buyer_summaries(*read_current_rows(spark, source_dir, "sales"))
    )
    return estimate_distinct_buyers(summary_table.read())


def profile_columns(extracts: DataFrame) -> DataFrame:
    """Compute row, null, blank string and approximate distinct counts per load for columns of any type.

    All columns are aggregated in a single scan, and only the sketches are shuffled.
    """

    def build_profile_expr(name: str, dtype: str) -> str:
        column = quoted(name)
        is_blank = f"trim({column}) = ''" if dtype == "string" else "false"
        sketch = f"hll_sketch_agg(if({column} is null, null, xxhash64({column})), {HLL_PRECISION})"
        return (
            f"struct({text_literal(name)} as column_name, count(*) as row_count, "
            f"count(*) - count({column}) as null_count, count_if({is_blank}) as blank_count, "
            f"{sketch} as sketch)"
        )

    profile_exprs = ", ".join(
        build_profile_expr(name, dtype)
        for name, dtype in extracts.dtypes
        if name != LOAD_DATE
    )
    shard_profiles = (
        group_by_load_and_shard(extracts)
        .agg(*named_columns(summaries=f"array({profile_exprs})"))
        .selectExpr(LOAD_DATE, "inline(summaries)")
    )
    return shard_profiles.groupBy(LOAD_DATE, "column_name").agg(
        *named_columns(
            row_count="sum(row_count)",
            null_count="sum(null_count)",
            blank_count="sum(blank_count)",
            distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of every raw load to expose source data drift between loads."""
    return union_with_table_name(
        {
            table: profile_columns(df)
            for table, df in read_all_raw_loads(spark, source_dir).items()
        }
    )
