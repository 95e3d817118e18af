"""Survival analysis of delivery times, treating undelivered orders as right-censored to avoid bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, product

from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import open_tables


def estimate_delivery_curve(orders: DataFrame, as_of_date: date | None) -> DataFrame:
    """Compute each store's Kaplan-Meier estimate of the share of orders delivered within N days.

    An undelivered order stays in the risk set (``waiting_orders``) through the day before ``as_of_date``.
    Orders are pre-aggregated by duration, so large stores don't skew the window partitions.
    """
    censor_date = f"date_sub({date_literal(as_of_date)}, 1)"
    duration_days = f"datediff(coalesce(delivery_date, {censor_date}), order_date)"
    histogram = (
        orders.filter(f"store_key is not null and {duration_days} >= 0")
        .groupBy("store_key", *named_columns(days=duration_days))
        .agg(*named_columns(orders="count(*)", delivered_orders="count(delivery_date)"))
    )
    store_window = Window.partitionBy("store_key")
    survival_probability = product(expr("1 - delivered_orders / waiting_orders")).over(
        store_window.orderBy("days")
    )
    return (
        histogram.withColumn(
            "waiting_orders", F.sum("orders").over(store_window.orderBy(desc("days")))
        )
        .filter("delivered_orders > 0")
        .select(
            "store_key",
            "days",
            "waiting_orders",
            "delivered_orders",
            (1 - survival_probability).alias("delivered_share"),
        )
    )


def delivery_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each store's share of orders delivered within N days, accounting for undelivered orders."""
    source = open_tables(spark, source_dir)
    return estimate_delivery_curve(
        source.current("orders"), source.latest_load("orders")
    )
