"""Product assortment analysis: ABC classification and return rate outliers.

Both analyses aggregate sales lines by product first, so window partitions are bounded by the number of products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import REVENUE, total
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
OUTLIER_DEVIATIONS = 3
OUTLIER_MIN_RETURNS = 3


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify products by cumulative revenue per year and currency: first 80% (A), next 15% (B) and the rest (C).

    A product that crosses a threshold gets the higher class; ties are broken by ascending product key. Products
    without positive revenue are excluded.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    product_revenue = (
        sales.filter("order_date is not null")
        .groupBy(
            *named_columns(order_year="year(order_date)"),
            "currency_code",
            "product_key",
        )
        .agg(*named_columns(revenue=total(REVENUE)))
        .filter("revenue > 0")
        .join(products, "product_key")
    )
    partition_clause = "partition by order_year, currency_code"
    cumulative_revenue = product_revenue.selectExpr(
        "*",
        f"sum(revenue) over ({partition_clause} order by revenue desc, product_key) as so_far",
        f"sum(revenue) over ({partition_clause}) as overall",
    )
    return cumulative_revenue.selectExpr(
        "order_year",
        "currency_code",
        "product_key",
        "product_name",
        "revenue",
        "double(so_far) / double(overall) as cumulative_share",
        f"case when 100 * (so_far - revenue) < {CLASS_A_PERCENT} * overall then 'A' "
        f"when 100 * (so_far - revenue) < {CLASS_B_PERCENT} * overall then 'B' else 'C' end as abc_class",
    )


def product_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's return rate by line count, and flag outliers far above the category rate.

    ``z_score`` is the binomial z-score against the category rate, and is null if that rate is 0 or 1.
    """
    sales, products = read_current_rows(spark, source_dir, "sales", "product")
    count_exprs = {
        "sold_units": "sum(greatest(quantity, 0))",
        "returned_units": "-sum(least(quantity, 0))",
        "line_count": "count(*)",
        "return_lines": "count_if(quantity < 0)",
    }
    product_counts = (
        sales.filter("quantity <> 0")
        .groupBy("product_key")
        .agg(*named_columns(**count_exprs))
    )
    category_window = "over (partition by category_key)"
    return_rates = product_counts.join(products, "product_key").selectExpr(
        "product_key",
        "category_key",
        *count_exprs,
        "return_lines / line_count as return_rate",
        f"sum(return_lines) {category_window} / sum(line_count) {category_window} as category_rate",
    )
    standard_error = "sqrt(category_rate * (1 - category_rate) / line_count)"
    return return_rates.selectExpr(
        "*", f"try_divide(return_rate - category_rate, {standard_error}) as z_score"
    ).selectExpr(
        "*",
        f"return_lines >= {OUTLIER_MIN_RETURNS} and coalesce(z_score, 0) > {OUTLIER_DEVIATIONS} as is_outlier",
    )
