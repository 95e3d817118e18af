"""Customer ranking and segmentation. Spend is summed without currency conversion, as in the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import next_load_date
from tillhouse.functions.money import REVENUE, total, sum_or_zero
from tillhouse.functions.sql import date_literal, named_columns
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.marts.definitions import customer_segmentation, with_customer_segment
from tillhouse.operators.ordering import with_ranks
from tillhouse.sources.loaded import LoadedTables
from tillhouse.storage.scratch import materialize

# Sort expression for each RFM score; higher values are worse.
RFM_SORT_EXPRESSIONS = {
    "recency_score": "recency_days",
    "frequency_score": "-order_count",
    "spend_score": "-spend",
}
PROFILE_DIMENSIONS = {
    "gender": "gender",
    "age_band": "string(bigint(age) - pmod(age, 10))",
    "continent": "continent",
    "country": "country",
}


def buyer_activity(source: LoadedTables) -> DataFrame:
    """Compute each customer's recency, order count and spend from orders dated before the latest load."""
    as_of_date = date_literal(source.latest_load("sales"))
    return (
        source.current("sales")
        .filter(f"customer_key is not null and order_date < {as_of_date}")
        .groupBy("customer_key")
        .agg(
            *named_columns(
                recency_days=f"datediff({as_of_date}, max(order_date))",
                order_count="count(distinct order_key)",
                spend=sum_or_zero(REVENUE),
            )
        )
    )


def customer_spend_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's exact rank and percent rank by total spend. Null keys rank as one customer."""
    (sales,) = read_current_rows(spark, source_dir, "sales")
    customer_spend = materialize(
        sales.groupBy("customer_key").agg(*named_columns(total_spend=total(REVENUE)))
    )
    return with_ranks(
        customer_spend, {"spend_rank": "total_spend"}, "customer_key"
    ).selectExpr(
        *customer_spend.columns,
        "spend_rank",
        "(spend_rank - 1) / greatest(ranked_rows - 1, 1) as spend_percentile",
    )


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5, based on the share of customers with strictly worse values.

    5 is best, and ties always get the same score. Recency is measured from the latest load date.
    """
    activity = materialize(buyer_activity(open_tables(spark, source_dir)))
    return with_ranks(activity, RFM_SORT_EXPRESSIONS, "customer_key").selectExpr(
        *activity.columns,
        *(
            f"int(1 + 5 * ({score_col} - 1) div ranked_rows) as {score_col}"
            for score_col in RFM_SORT_EXPRESSIONS
        ),
    )


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customers who entered, stayed in or left the top 10% between consecutive loads.

    Each load is ranked independently, as the customer mart would have been on that day. A customer with no
    sales lines in one of the two loads is labeled 'Absent' for that load.
    """
    source = open_tables(spark, source_dir)
    load_dates = source.load_dates("sales")
    customer_spend = (
        source.accepted("sales")
        .groupBy("load_date", "customer_key")
        .agg(*named_columns(total_spend=total(REVENUE)))
    )
    stack_expr = f"stack(2, load_date, null, customer_segment, {next_load_date(load_dates)}, customer_segment, null)"
    return (
        with_customer_segment(customer_spend, within=["load_date"])
        .selectExpr("customer_key", f"{stack_expr} as (seen_on, earlier, later)")
        .filter(
            f"customer_key is not null and seen_on > {date_literal(min(load_dates, default=None))}"
        )
        .groupBy(*named_columns(load_date="seen_on"), "customer_key")
        .agg(
            *named_columns(
                from_segment="coalesce(max(earlier), 'Absent')",
                to_segment="coalesce(max(later), 'Absent')",
            )
        )
        .groupBy("load_date", "from_segment", "to_segment")
        .agg(*named_columns(customer_count="count(*)"))
    )


def top_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare top customers with the rest by gender, age band, continent and country.

    Based on the rows of the customer mart. ``customer_share`` sums to 1 per segment and dimension,
    with null treated as a separate value.
    """
    source = open_tables(spark, source_dir)
    mart = customer_segmentation(
        source.current("sales"), source.versions("customer").filter("valid_to is null")
    )
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in PROFILE_DIMENSIONS.items()
    )
    group_cols = ("customer_segment", "dimension_name", "dimension_value")
    return (
        mart.selectExpr(
            "*",
            f"stack({len(PROFILE_DIMENSIONS)}, {stack_args}) as (dimension_name, dimension_value)",
        )
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                buyers="count(*)",
                spend=sum_or_zero("total_spend"),
                orders="sum(total_orders)",
            )
        )
        .select(
            *group_cols,
            *named_columns(
                customer_count="buyers",
                customer_share="buyers / sum(buyers) over (partition by customer_segment, dimension_name)",
                total_spend="spend",
                total_orders="orders",
                average_order_value="double(spend) / orders",
            ),
        )
    )
