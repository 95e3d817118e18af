"""Order-level delivery times and late delivery rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import (
    DELIVERY_DAYS,
    IS_LATE,
    LATE_AFTER_DAYS,
    ORDER_MONTH,
)
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.operators.joins import skew_aware_join


def delivery_order_delay_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late orders per store and month, with the exact median and 90th percentile delivery time.

    An order counts as delivered once all its lines are. Percentiles are computed from a histogram of delivery
    days, so large stores don't skew the window partitions.
    """
    (sales,) = read_current_rows(spark, source_dir, "sales")
    orders = (
        sales.filter("store_key is not null and order_date is not null")
        .groupBy("order_key", "store_key", "order_date")
        .agg(
            *named_columns(
                days=f"if(count(delivery_date) = count(*), max({DELIVERY_DAYS}), null)"
            )
        )
    )
    delivered_sum_prefix = (
        "sum(if(days is null, 0, count)) over (partition by store_key, order_month"
    )
    histogram = (
        orders.groupBy("store_key", *named_columns(order_month=ORDER_MONTH), "days")
        .count()
        .selectExpr(
            "*",
            f"{delivered_sum_prefix}) as delivered",
            f"{delivered_sum_prefix} order by days) as no_slower",
        )
    )
    late_count = f"sum(if(days > {LATE_AFTER_DAYS}, count, 0))"
    return histogram.groupBy("store_key", "order_month").agg(
        *named_columns(
            order_count="sum(count)",
            delivered_orders="max(delivered)",
            late_orders=late_count,
            late_percentage=f"try_divide(100 * {late_count}, max(delivered))",
            median_days="min(days) filter (where 2 * no_slower >= delivered)",
            p90_days="min(days) filter (where 10 * no_slower >= 9 * delivered)",
        )
    )


def delivery_by_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean delivery time and late rate by year, store and customer country (null if unknown).

    An order is late after more than seven days. Undelivered orders and orders from unknown stores are excluded.
    """
    source = open_tables(spark, source_dir)
    orders, customers, stores = source.current_of("orders", "customer", "store")
    delivered_orders = orders.filter(
        "store_key is not null and order_date is not null and delivery_date is not null"
    )
    destinations = customers.selectExpr(
        "customer_key", "country as destination_country"
    )
    aggregations = {
        "delivered_orders": "count(*)",
        "late_orders": f"count_if({IS_LATE})",
        "average_days": f"sum({DELIVERY_DAYS}) / count(*)",
        "late_percentage": f"100 * count_if({IS_LATE}) / count(*)",
    }
    return (
        skew_aware_join(
            delivered_orders,
            destinations,
            "customer_key",
            ["order_key"],
            "left",
            census=source.latest("orders"),
        )
        .groupBy(
            *named_columns(order_year="year(order_date)"),
            "store_key",
            "destination_country",
        )
        .agg(*named_columns(**aggregations))
        .join(
            stores.selectExpr("store_key", "country_code as store_country"), "store_key"
        )
        .select(
            "order_year",
            "store_key",
            "destination_country",
            "store_country",
            *aggregations,
        )
    )
