"""Year-over-year revenue analysis: price-volume-mix decomposition and like-for-like store growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import ORDER_MONTH
from tillhouse.functions.money import (
    REVENUE,
    growth_rate,
    rounded_quotient,
    total,
    sum_or_zero,
)
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows
from tillhouse.storage.scratch import materialize


def revenue_price_volume_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into effects that sum to it exactly.

    ``range_effect`` covers products sold in only one of the two years. For the rest, ``volume_effect`` is the
    change in units at the prior year's average price, ``mix_effect`` is the shift between lower- and higher-priced
    products, and ``price_effect`` is the change in each product's selling price. Returns are excluded.

    New and discontinued categories are entirely range effect, and unknown products get a null category, so the rows
    for a year and currency sum to its total change. A year is included if both it and the prior year have sales.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    yearly_sales = materialize(
        sales.filter("order_date is not null and quantity > 0 and net_price >= 0")
        .groupBy(
            *named_columns(sold_in="year(order_date)"), "currency_code", "product_key"
        )
        .agg(
            *named_columns(
                sold=f"struct(sum(quantity) as units, {total(REVENUE)} as revenue)"
            )
        )
    )
    comparable_years = yearly_sales.selectExpr("sold_in as order_year").intersect(
        yearly_sales.selectExpr("sold_in + 1")
    )
    yoy_sales = (
        yearly_sales.selectExpr(
            "*",
            "stack(2, sold_in, sold, null, sold_in + 1, null, sold) as (order_year, new, old)",
        )
        .groupBy("order_year", "currency_code", "product_key")
        .agg(*named_columns(new="max(new)", old="max(old)"))
        .join(comparable_years, "order_year", "left_semi")
        .join(products.select("product_key", "category_key"), "product_key", "left")
    )
    both_years_filter = "filter (where old is not null and new is not null)"
    category_totals = yoy_sales.groupBy(
        "order_year", "category_key", "currency_code"
    ).agg(
        *named_columns(
            previous_revenue=sum_or_zero("old.revenue"),
            revenue=sum_or_zero("new.revenue"),
            old_units=f"sum(old.units) {both_years_filter}",
            new_units=f"sum(new.units) {both_years_filter}",
            kept_old=f"coalesce(sum(old.revenue) {both_years_filter}, 0)",
            kept_new=f"coalesce(sum(new.revenue) {both_years_filter}, 0)",
            at_old_prices=sum_or_zero(
                rounded_quotient("old.revenue * new.units", "old.units", 4)
            ),
        )
    )
    revenue_at_prior_mix = (
        f"coalesce({rounded_quotient('kept_old * new_units', 'old_units', 4)}, 0)"
    )
    return category_totals.select(
        "order_year",
        "category_key",
        "currency_code",
        "previous_revenue",
        "revenue",
        *named_columns(
            volume_effect=f"{revenue_at_prior_mix} - kept_old",
            mix_effect=f"at_old_prices - {revenue_at_prior_mix}",
            price_effect="kept_new - at_old_prices",
            range_effect="(revenue - kept_new) - (previous_revenue - kept_old)",
        ),
    )


def store_like_for_like_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly year-over-year growth for all stores and for stores open throughout both months.

    The difference between the two rates is the contribution of store openings and closures. Only months and
    currencies with sales lines in both years are included.
    """
    sales, stores = read_current_rows(spark, source_dir, "sales", "store")
    monthly_revenue = (
        sales.filter("order_date is not null")
        .groupBy("store_key", "currency_code", *named_columns(sold_in=ORDER_MONTH))
        .agg(*named_columns(amount=sum_or_zero(REVENUE)))
        .join(
            stores.select("store_key", "open_date", "close_date"), "store_key", "left"
        )
    )
    stack_expr = "stack(2, sold_in, amount, null, add_months(sold_in, 12), null, amount) as (order_month, new, old)"
    is_comparable = "open_date <= add_months(order_month, -12) and coalesce(close_date > last_day(order_month), true)"
    totals = (
        monthly_revenue.selectExpr("*", stack_expr)
        .groupBy("order_month", "currency_code")
        .agg(
            *named_columns(
                revenue=total("new"),
                previous_revenue=total("old"),
                comparable_stores=f"count(distinct if({is_comparable}, store_key, null))",
                comparable_revenue=sum_or_zero(f"if({is_comparable}, new, null)"),
                comparable_previous_revenue=sum_or_zero(
                    f"if({is_comparable}, old, null)"
                ),
            )
        )
    )
    return totals.filter("revenue is not null and previous_revenue is not null").select(
        "*",
        *named_columns(
            total_growth=growth_rate("revenue", "previous_revenue"),
            like_for_like_growth=growth_rate(
                "comparable_revenue", "comparable_previous_revenue"
            ),
        ),
    )
