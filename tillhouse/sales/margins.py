"""Product margin rankings and discount analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import MARGIN, total
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows
from tillhouse.operators.joins import skew_aware_join
from tillhouse.tables import LINE_KEY

TOP_PRODUCTS = 10

# Compare prices instead of dividing them, so a discount of exactly 10% or 25% falls in the lower band.
DISCOUNT_BAND = (
    "case when net_price > unit_price then 'markup' when net_price = unit_price then 'none' "
    "when net_price >= 0.90 * unit_price then 'low' when net_price >= 0.75 * unit_price then 'medium' "
    "else 'high' end"
)


def top_products_by_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by margin per year, category and currency, breaking ties by ascending product key."""
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    product_margins = (
        sales.filter(f"order_date is not null and {MARGIN} is not null")
        .groupBy(
            *named_columns(order_year="year(order_date)"),
            "currency_code",
            "product_key",
        )
        .agg(*named_columns(total_quantity="sum(quantity)", margin=total(MARGIN)))
    )
    # Sales lines are pre-aggregated, so each window partition has at most one row per product.
    rank_window = "partition by order_year, category_key, currency_code order by margin desc, product_key"
    return (
        product_margins.join(products, "product_key")
        .selectExpr(
            "order_year",
            "category_key",
            "currency_code",
            f"row_number() over ({rank_window}) as margin_rank",
            "product_key",
            "product_name",
            "total_quantity",
            "margin",
        )
        .filter(f"margin_rank <= {TOP_PRODUCTS}")
    )


def discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate list revenue, discount amount and margin by category, currency and discount band.

    The bands are 'markup', 'none', 'low' (up to 10%), 'medium' (up to 25%) and 'high'. Returns are included
    as negative quantities.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    sales_lines = sales.filter(
        "unit_price > 0 and net_price is not null and quantity is not null"
    )
    return (
        skew_aware_join(
            sales_lines,
            products.select("product_key", "category_key"),
            "product_key",
            LINE_KEY,
        )
        .groupBy(
            "category_key", "currency_code", *named_columns(discount_band=DISCOUNT_BAND)
        )
        .agg(
            *named_columns(
                line_count="count(*)",
                list_revenue=total("unit_price * quantity"),
                discount_amount=total("(unit_price - net_price) * quantity"),
                margin=total(MARGIN),
            )
        )
    )


def discount_response_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a least squares regression of quantity on discount for each subcategory.

    The slope is the change in units per line for a 100% discount. Slope and intercept are null if the discount
    is constant. Returns, zero-price lines and markups are excluded; outliers are kept.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    # Scale to integers first: equal integer ratios yield the same double, while decimal fractions may not.
    sales_lines = sales.filter(
        "quantity > 0 and net_price > 0 and net_price <= unit_price"
    ).selectExpr(
        "*",
        "double(10000 * (unit_price - net_price)) / double(10000 * unit_price) as discount",
    )
    discount_varies = "min(discount) < max(discount)"
    return (
        skew_aware_join(
            sales_lines,
            products.select("product_key", "sub_category_key"),
            "product_key",
            LINE_KEY,
        )
        .groupBy("sub_category_key")
        .agg(
            *named_columns(
                line_count="count(*)",
                mean_discount="avg(discount)",
                mean_quantity="avg(quantity)",
                intercept=f"if({discount_varies}, regr_intercept(quantity, discount), null)",
                slope=f"if({discount_varies}, regr_slope(quantity, discount), null)",
            )
        )
    )
