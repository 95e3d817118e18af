"""Approximate percentiles of monetary amounts using mergeable quantile sketches.

The sketches store doubles, so each estimate is mapped back to an exact amount present in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillhouse.functions.money import REVENUE, total
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows
from tillhouse.marts.definitions import STANDARD_SEGMENT, TOP_SEGMENT
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 10_000
# Order values use a lower accuracy because every task holds one sketch per store, year and currency.
ORDER_VALUE_ACCURACY = 1_000
ORDER_VALUE_QUANTILES = {"p50_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}


def approx_customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label the top 10% of buyers using the approximate 90th percentile of spend, without a global sort.

    The threshold is an actual spend value within 0.1% of the exact rank. Buyers with equal spend get the same label.
    """
    (sales,) = read_current_rows(spark, source_dir, "sales")
    sales_lines = sales.filter(f"customer_key is not null and {REVENUE} is not null")
    customer_spend = materialize(
        sales_lines.groupBy("customer_key").agg(
            *named_columns(total_spend=total(REVENUE))
        )
    )
    approx_p90 = customer_spend.selectExpr(
        f"percentile_approx(double(total_spend), 0.9, {ACCURACY})"
    ).first()[0]
    customers_at_p90 = customer_spend.filter(expr("double(total_spend)") == approx_p90)
    threshold = customers_at_p90.agg(F.min("total_spend")).first()[0]
    return customer_spend.withColumn(
        "spend_threshold", lit(threshold).cast("decimal(38,4)")
    ).selectExpr(
        "*",
        f"if(total_spend >= spend_threshold, '{TOP_SEGMENT}', '{STANDARD_SEGMENT}') as customer_segment",
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per store, year and currency.

    Each result is an actual order value, including returns, within 0.1% of the exact rank.
    """
    (sales,) = read_current_rows(spark, source_dir, "sales")
    group_key = "struct(store_key, year(order_date) as order_year, currency_code)"
    orders = materialize(
        sales.filter(f"order_date is not null and {REVENUE} is not null")
        .groupBy(*named_columns(market=group_key), "order_key")
        .agg(*named_columns(value=total(REVENUE)))
    )
    quantiles = ", ".join(map(str, ORDER_VALUE_QUANTILES.values()))
    estimates = orders.groupBy("market").agg(
        *named_columns(
            estimates=f"percentile_approx(double(value), array({quantiles}), {ORDER_VALUE_ACCURACY})"
        )
    )
    exact_value_exprs = {
        name: f"min(value) filter (where double(value) = estimates[{index}])"
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    }
    return (
        skew_aware_join(orders, materialize(estimates), "market", ["order_key"])
        .groupBy("market")
        .agg(*named_columns(order_count="count(*)", **exact_value_exprs))
        .select("market.*", "order_count", *exact_value_exprs)
    )
