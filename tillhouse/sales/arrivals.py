"""Measure how late sales arrive in the extracts, which shows how long to wait before closing a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_array
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import open_tables
from tillhouse.tables import LINE_KEY


def sales_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each store's sales lines by the number of loads missed between their order date and first appearance.

    Store and order date come from the load in which a line first appeared. Lines in the initial load are
    excluded because their arrival date is unknown.
    """
    source = open_tables(spark, source_dir)
    load_dates_sql = date_array(source.load_dates("sales"))
    first_seen_df = (
        source.accepted("sales")
        .groupBy(*LINE_KEY)
        .agg(
            *named_columns(
                first_load="min(load_date)",
                store_key="min_by(store_key, load_date)",
                order_date="min_by(order_date, load_date)",
            )
        )
    )
    missed_loads_expr = (
        f"size(filter({load_dates_sql}, day -> day > order_date and day < first_load))"
    )
    return (
        first_seen_df.filter(
            f"order_date < first_load and first_load > array_min({load_dates_sql})"
        )
        .groupBy("store_key", *named_columns(missed_loads=missed_loads_expr))
        .agg(
            *named_columns(
                line_count="count(*)",
                longest_wait_days="max(datediff(first_load, order_date))",
            )
        )
        .selectExpr(
            "*",
            "line_count / sum(line_count) over (partition by store_key) as line_share",
        )
    )
