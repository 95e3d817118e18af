"""Point-in-time queries and stale attribute checks on the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import open_tables
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.versions import valid_on
from tillhouse.tables import LINE_KEY

UNTRACKED_MART_COLUMNS = ("gender", "age", "continent", "country")
# Window partitions stay small because a customer has at most one version per load.
CUSTOMER_HISTORY_WINDOW = "over (partition by customer_key order by valid_from)"


def sales_customer_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each current sales line to its customer's address and occupation as of the order date.

    ``match_type`` is 'valid' if a version covers that date, and 'none' for a history gap or an unknown customer.
    Orders that predate the customer's first version fall back to that version and are marked 'before_history'.
    """
    source = open_tables(spark, source_dir)
    customer_columns = ("valid_from", "city", "state_code", "country", "occupation")
    versions = source.versions("customer").selectExpr(
        "customer_key",
        *customer_columns,
        "valid_to",
        f"row_number() {CUSTOMER_HISTORY_WINDOW} = 1 as is_first",
    )
    lines = source.current("sales").select(*LINE_KEY, "customer_key", "order_date")
    join_condition = (
        f"{valid_on('order_date')} or (is_first and order_date < valid_from)"
    )
    return skew_aware_join(
        lines,
        versions,
        "customer_key",
        LINE_KEY,
        "left",
        join_condition,
        census=source.latest("sales"),
    ).selectExpr(
        *lines.columns,
        "case when valid_from <= order_date then 'valid' when valid_from > order_date then 'before_history' "
        "else 'none' end as match_type",
        *customer_columns,
    )


def sales_price_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product version's list price with the unit prices of the lines sold while it was valid.

    ``price_gap`` is the revenue gained or lost relative to the list price. Lines that predate a product's first
    version or fall in a history gap have no list price and are excluded.
    """
    source = open_tables(spark, source_dir)
    version_columns = ("product_key", "valid_from", "valid_to", "list_price")
    prices = (
        source.versions("product")
        .filter("list_price is not null")
        .select(*version_columns)
    )
    lines = source.current("sales").filter("unit_price is not null")
    return (
        skew_aware_join(
            lines, prices, "product_key", LINE_KEY, condition=valid_on("order_date")
        )
        .groupBy(*version_columns)
        .agg(
            *named_columns(
                line_count="count(*)",
                lines_above="count_if(unit_price > list_price)",
                lines_below="count_if(unit_price < list_price)",
                price_gap=sum_or_zero("(unit_price - list_price) * quantity"),
            )
        )
    )


def customer_stale_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer attributes that are stale in the mart because untracked changes don't open a new version.

    Returns one row per customer and mismatched column, with the values from the open version and the latest load.
    """
    source = open_tables(spark, source_dir)
    string_casts = ", ".join(
        f"string({column}) as {column}" for column in UNTRACKED_MART_COLUMNS
    )
    stored = source.versions("customer").filter("valid_to is null")
    stored = stored.selectExpr(
        "customer_key", f"struct({string_casts}) as stored", "valid_from"
    )
    latest = source.current("customer").selectExpr(
        "customer_key", f"struct({string_casts}) as latest"
    )
    stack_args = ", ".join(
        f"'{column}', stored.{column}, latest.{column}"
        for column in UNTRACKED_MART_COLUMNS
    )
    return (
        stored.join(latest, "customer_key")
        .selectExpr(
            "customer_key",
            f"stack({len(UNTRACKED_MART_COLUMNS)}, {stack_args}) as (column_name, stored_value, source_value)",
            "valid_from",
        )
        .filter("not stored_value <=> source_value")
    )


def customer_relocation_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count customer moves by origin, destination and the load date on which they were detected.

    A move is a change of country or state between consecutive versions with no gap between them.
    """
    versions = open_tables(spark, source_dir).versions("customer")
    transitions = versions.select(
        *named_columns(
            move_date="valid_from",
            from_country=f"lag(country) {CUSTOMER_HISTORY_WINDOW}",
            from_state=f"lag(state_code) {CUSTOMER_HISTORY_WINDOW}",
            to_country="country",
            to_state="state_code",
            left_on=f"lag(valid_to) {CUSTOMER_HISTORY_WINDOW}",
        )
    )
    return (
        transitions.filter(
            "left_on = move_date and not (from_country <=> to_country and from_state <=> to_state)"
        )
        .groupBy("move_date", "from_country", "from_state", "to_country", "to_state")
        .agg(*named_columns(customer_count="count(*)"))
    )
