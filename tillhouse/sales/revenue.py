"""Revenue reporting: USD conversion, rollups, period-over-period growth and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ORDER_MONTH, next_load_date
from tillhouse.functions.money import (
    COST,
    MARGIN,
    REVENUE,
    growth_rate,
    cast_money,
    total,
    sum_or_zero,
)
from tillhouse.functions.sql import quoted_names, named_columns, string_array
from tillhouse.inputs import read_current_rows, open_tables
from tillhouse.operators.as_of import as_of_join
from tillhouse.operators.joins import skew_aware_join, star_join
from tillhouse.tables import LINE_KEY

ROLLUP_COLUMNS = (
    "currency_code",
    "order_year",
    "month_number",
    "store_key",
    "category_key",
)
# Ordered from finest to coarsest grain; each level drops one more grouping column.
ROLLUP_LEVELS = {
    name: ROLLUP_COLUMNS[: len(ROLLUP_COLUMNS) - num_dropped]
    for num_dropped, name in enumerate(("category", "store", "month", "year", "total"))
}


def sales_performance_in_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate revenue, cost and margin in USD by month, store and category.

    Each line is converted at the latest daily rate as of its order date. Lines with no rate are counted but
    excluded from the amounts.
    """
    sales, rates, products, stores = read_current_rows(
        spark, source_dir, "sales", "currency_exchange", "product", "store"
    )
    usd_rates = rates.filter("to_currency = 'USD' and exchange_rate > 0").selectExpr(
        "from_currency as currency_code", "rate_date", "exchange_rate as daily_rate"
    )
    dimensions = {
        "product_key": products.select("product_key", "category_key"),
        "store_key": stores.select("store_key"),
    }
    sales_lines = star_join(
        sales.filter("order_date is not null"), dimensions, LINE_KEY
    )
    # Scale the rate to integer millionths so that multiplying it by an amount loses no decimal precision.
    lines_with_rates = as_of_join(
        sales_lines, usd_rates, ["currency_code"], "order_date", "rate_date", LINE_KEY
    ).selectExpr(
        "*",
        "if(currency_code = 'USD', 1000000, bigint(daily_rate * 1000000)) as millionths",
    )
    amount_exprs = {"revenue_usd": REVENUE, "cost_usd": COST, "margin_usd": MARGIN}
    return lines_with_rates.groupBy(
        *named_columns(order_month=ORDER_MONTH), "store_key", "category_key"
    ).agg(
        *named_columns(
            line_count="count(*)",
            unconverted_lines="count_if(millionths is null)",
            **{
                name: f"double(sum({amount} * millionths)) / 1e6"
                for name, amount in amount_exprs.items()
            },
        )
    )


def sales_category_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales per currency by month, store and category, with distinct order counts at every level.

    Within each group, an order is counted only on its first row at the finest grain. This makes the counts additive,
    so subtotals can be computed from pre-aggregated rows instead of expanding every sales line five times.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    sales_lines = skew_aware_join(
        sales.filter("order_date is not null"),
        products.select("product_key", "category_key"),
        "product_key",
        LINE_KEY,
    ).selectExpr(
        "*", "year(order_date) as order_year", "month(order_date) as month_number"
    )
    order_subtotals = sales_lines.groupBy("order_key", *ROLLUP_COLUMNS).agg(
        *named_columns(revenue=total(REVENUE), margin=total(MARGIN))
    )

    # Each order now has at most one row per finest-grain group, regardless of its line count.
    order_window = (
        f"over (partition by order_key order by {quoted_names(ROLLUP_COLUMNS)})"
    )
    first_row_flags = {
        f"{level}_orders": f"int(not lag(struct({quoted_names(columns)})) {order_window} <=> struct({quoted_names(columns)}))"
        for level, columns in ROLLUP_LEVELS.items()
    }
    sum_exprs = {
        name: f"sum({name})" for name in (*first_row_flags, "revenue", "margin")
    }
    base_totals = (
        order_subtotals.select("*", *named_columns(**first_row_flags))
        .groupBy(*ROLLUP_COLUMNS)
        .agg(*named_columns(**sum_exprs))
    )

    level_index = "bit_count(grouping_id())"
    totals = base_totals.groupingSets(
        list(map(list, ROLLUP_LEVELS.values())), *ROLLUP_COLUMNS
    ).agg(
        *named_columns(
            level_name=f"{string_array(ROLLUP_LEVELS)}[{level_index}]",
            total_orders=f"array({', '.join(sum_exprs[name] for name in first_row_flags)})[{level_index}]",
            revenue=sum_or_zero("revenue"),
            margin=sum_or_zero("margin"),
        )
    )
    return totals.select(
        "level_name", *ROLLUP_COLUMNS, "total_orders", "revenue", "margin"
    )


def store_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly revenue per store and currency, with MoM growth, YoY growth and a year-to-date total.

    Growth is null if the comparison month has no sales lines or no revenue; it never falls back to an earlier month.
    """
    (sales,) = read_current_rows(spark, source_dir, "sales")
    monthly_revenue = (
        sales.filter("store_key is not null and order_date is not null")
        .groupBy("store_key", "currency_code", *named_columns(order_month=ORDER_MONTH))
        .agg(*named_columns(revenue=sum_or_zero(REVENUE)))
    )
    partition_clause = "partition by store_key, currency_code"

    def lag_revenue(months: int) -> str:
        return (
            f"max(revenue) over ({partition_clause} order by 12 * year(order_month) + month(order_month) "
            f"range between {months} preceding and {months} preceding)"
        )

    return monthly_revenue.select(
        "*",
        *named_columns(
            month_growth=growth_rate("revenue", lag_revenue(1)),
            year_growth=growth_rate("revenue", lag_revenue(12)),
            year_to_date=cast_money(
                f"sum(revenue) over ({partition_clause}, year(order_month) order by order_month)"
            ),
        ),
    )


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how each load restated the revenue or line count of months that ended before the previous load.

    These changes invalidate previously reported figures. Returns one row per load, month and currency that
    changed; a month missing from either load is treated as zero in that load.
    """
    source = open_tables(spark, source_dir)
    load_dates = source.load_dates("sales")
    load_totals = (
        source.accepted("sales")
        .filter("order_date is not null")
        .groupBy("load_date", *named_columns(order_month=ORDER_MONTH), "currency_code")
        .agg(*named_columns(amount=sum_or_zero(REVENUE), lines="count(*)"))
    )
    # Emit each load's totals twice: once to compare with the previous load and once with the next.
    stack_args = f"load_date, {next_load_date(load_dates[::-1])}, true, {next_load_date(load_dates)}, load_date, false"
    return (
        load_totals.selectExpr(
            "* except (load_date)",
            f"stack(2, {stack_args}) as (newer_load, older_load, is_newer)",
        )
        .filter("newer_load is not null and last_day(order_month) < older_load")
        .groupBy(*named_columns(load_date="newer_load"), "order_month", "currency_code")
        .agg(
            *named_columns(
                previous_revenue=sum_or_zero("if(is_newer, 0, amount)"),
                revenue=sum_or_zero("if(is_newer, amount, 0)"),
                revenue_change=sum_or_zero("if(is_newer, amount, -amount)"),
                previous_line_count="sum(if(is_newer, 0, lines))",
                line_count="sum(if(is_newer, lines, 0))",
            )
        )
        .filter("revenue_change <> 0 or line_count <> previous_line_count")
    )
