"""Customer lifecycle reports: cohort retention, order sequences and late-arriving customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ORDER_MONTH
from tillhouse.functions.money import REVENUE, cast_money, total
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import with_running_total
from tillhouse.storage.scratch import materialize
from tillhouse.tables import LINE_KEY

HAS_CUSTOMER_AND_DATE = "customer_key is not null and order_date is not null"


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Includes every order with a customer key and a date, even if the customer is unknown. Months in which a
    cohort has no orders are omitted.
    """
    (orders,) = read_current_rows(spark, source_dir, "orders")
    # Aggregate to one row per customer and month to bound the window partition, even for the walk-in account.
    active_months = (
        orders.filter(HAS_CUSTOMER_AND_DATE)
        .groupBy("customer_key", *named_columns(order_month=ORDER_MONTH))
        .count()
    )
    cohort_size = "max(active_customers) over (partition by cohort_month)"
    return (
        active_months.selectExpr(
            "*", "min(order_month) over (partition by customer_key) as cohort_month"
        )
        .groupBy(
            "cohort_month",
            *named_columns(
                months_since="int(months_between(order_month, cohort_month))"
            ),
        )
        .agg(*named_columns(active_customers="count(*)", order_count="sum(count)"))
        .selectExpr(
            "cohort_month",
            "months_since",
            f"{cohort_size} as cohort_size",
            "active_customers",
            "order_count",
            f"active_customers / {cohort_size} as retention",
        )
    )


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each customer's orders chronologically, with days since the previous order and cumulative spend.

    Same-day ties are broken by order key, and an order with no lines has a value of 0. The walk-in account is
    numbered like any other, but its rows are spread across several tasks.
    """
    orders, order_rows = read_current_rows(spark, source_dir, "orders", "order_rows")
    order_totals = order_rows.groupBy("order_key").agg(
        *named_columns(value=total(REVENUE))
    )
    orders_with_value = (
        orders.filter(HAS_CUSTOMER_AND_DATE)
        .join(order_totals, "order_key", "left")
        .selectExpr(
            "order_key",
            "customer_key",
            "order_date",
            f"{cast_money('coalesce(value, 0)')} as order_value",
        )
    )
    sequenced_orders = with_running_total(
        materialize(orders_with_value),
        "customer_key",
        ["order_date", "order_key"],
        "order_value",
    )
    return sequenced_orders.selectExpr(
        "order_key",
        "customer_key",
        "order_date",
        "position as order_number",
        "datediff(order_date, previous) as days_since_previous",
        "order_value",
        f"{cast_money('running_total')} as running_spend",
    )


def late_arriving_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers whose sales were loaded before their customer record, or whose record never arrived.

    ``waiting_lines`` counts the distinct sales lines that referenced the customer while the record was missing,
    all of which were excluded from the customer mart.
    """
    source = open_tables(spark, source_dir)
    first_loads = (
        source.accepted("customer")
        .groupBy("customer_key")
        .agg(*named_columns(first_customer_load="min(load_date)"))
    )
    sales_lines = (
        source.accepted("sales")
        .filter("customer_key is not null")
        .select(*LINE_KEY, "customer_key", "load_date")
    )
    return (
        skew_aware_join(
            sales_lines,
            first_loads,
            "customer_key",
            LINE_KEY,
            "left",
            census=source.raw("sales"),
        )
        .filter("first_customer_load is null or load_date < first_customer_load")
        .groupBy("customer_key", "first_customer_load")
        .agg(
            *named_columns(
                first_sales_load="min(load_date)",
                waiting_lines="count(distinct order_key, line_number)",
            )
        )
        .selectExpr(
            "customer_key",
            "first_sales_load",
            "first_customer_load",
            "datediff(first_customer_load, first_sales_load) as wait_days",
            "waiting_lines",
        )
    )
