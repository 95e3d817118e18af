"""Detect spikes in each store's daily order count relative to a rolling baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows

BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_MIN_ORDERS = 5


def store_order_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each store's daily order count and its z-score against the preceding four weeks.

    Days without orders count as 0. The spike test uses integer arithmetic, so rounding never pushes a z-score of
    exactly 3 over the threshold. A baseline with zero variance gives a null z-score and no spike.
    """
    (orders,) = read_current_rows(spark, source_dir, "orders")
    daily_counts = (
        orders.filter("store_key is not null and order_date is not null")
        .groupBy("store_key", "order_date")
        .agg(*named_columns(order_count="count(*)"))
    )
    baseline_window = (
        "over (partition by store_key order by unix_date(order_date) "
        f"range between {BASELINE_DAYS} preceding and 1 preceding)"
    )
    count = "cast(order_count as decimal(15,0))"
    total = f"coalesce(sum({count}) {baseline_window}, 0)"
    # Scale the deviation from the mean by the number of days, and the variance by its square.
    scaled_df = daily_counts.selectExpr(
        "*",
        f"double({total}) / {BASELINE_DAYS} as baseline_mean",
        f"{BASELINE_DAYS} * {count} - {total} as excess",
        f"{BASELINE_DAYS} * coalesce(sum({count} * {count}) {baseline_window}, 0) - {total} * {total} as variance",
    )
    exceeds_threshold = (
        f"variance > 0 and excess * abs(excess) > {SPIKE_DEVIATIONS**2} * variance"
    )
    return scaled_df.selectExpr(
        "* except (excess, variance)",
        "try_divide(double(excess), sqrt(variance)) as z_score",
        f"order_count >= {SPIKE_MIN_ORDERS} and {exceeds_threshold} as is_spike",
    )
