"""Heavy hitter detection in extracts using frequent-item sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named_columns
from tillhouse.inputs import open_tables
from tillhouse.sketches.lanes import group_by_load_and_shard
from tillhouse.tables import LOAD_DATE

KEY_COLUMNS = ("customer_key", "store_key", "product_key")
# This many counters keeps the estimation error below 0.1% of the row count. A 0.75% threshold therefore
# reports every value at 1% or more and none below 0.5%, and at most 154 values can reach it.
SKETCH_COUNTERS = 4096
MIN_REPORTED_SHARE = 0.0075
MAX_REPORTED_KEYS = 200


def find_heavy_hitters(extracts: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Find non-null values that make up about 1% or more of a load, in a single pass that shuffles only sketches."""
    shard_sketches = group_by_load_and_shard(extracts).agg(
        *named_columns(
            rows="count(*)",
            **{
                column: f"approx_top_k_accumulate({column}, {SKETCH_COUNTERS})"
                for column in columns
            },
        )
    )
    top_k_exprs = {
        column: f"approx_top_k_estimate(approx_top_k_combine({column}), {MAX_REPORTED_KEYS})"
        for column in columns
    }
    top_k_by_load = shard_sketches.groupBy(LOAD_DATE).agg(
        *named_columns(load_rows="sum(rows)", **top_k_exprs)
    )
    return (
        top_k_by_load.unpivot(
            [LOAD_DATE, "load_rows"], list(columns), "column_name", "top"
        )
        .selectExpr(
            LOAD_DATE,
            "column_name",
            "inline(top) as (key_value, estimated_rows)",
            "load_rows",
        )
        .filter(
            f"key_value is not null and estimated_rows >= {MIN_REPORTED_SHARE} * load_rows"
        )
    )


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot customer, store and product keys in each raw sales load, such as catch-all accounts.

    These keys would cause skew in a regular join. Counts include duplicates and rows with invalid line keys.
    """
    return find_heavy_hitters(
        open_tables(spark, source_dir, with_refused=True).raw("sales"), KEY_COLUMNS
    )
