"""Transformations that build the three marts from the current sales lines and dimensions.

All joins are inner: a line with no matching dimension row is dropped, and a duplicate calendar date
double-counts its lines. ``sales_orphan_report`` measures both. No currency conversion is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DELIVERY_DAYS, IS_LATE
from tillhouse.functions.money import COST, MARGIN, REVENUE, rounded_quotient, total
from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.operators.grouping import repartition_if_balanced
from tillhouse.operators.joins import estimate_size_bytes, fits_broadcast, star_join
from tillhouse.operators.ordering import with_ranks
from tillhouse.storage.scratch import materialize
from tillhouse.tables import LINE_KEY

TOP_SEGMENT = "Top 10%"
STANDARD_SEGMENT = "Standard"
# Below this size, a second shuffle of the sales lines is cheaper than checking whether one shuffle is enough.
MIN_GATHERED_BYTES = 8 * 2**20

MONTH_COLUMNS = ("calendar_year", "month_name", "month_number")
STORE_COLUMNS = ("store_key", "store_code", "country_name")
PRODUCT_COLUMNS = ("category_key", "category_name", "brand", "product_name")
SALES_GRAIN = (*MONTH_COLUMNS, *STORE_COLUMNS, *PRODUCT_COLUMNS, "currency_code")
SALES_TOTALS = {
    "total_orders": "count(distinct order_key)",
    "total_quantity": "sum(quantity)",
    "total_revenue": total(REVENUE),
    "total_cost": total(COST),
    "total_margin": total(MARGIN),
}
MARGIN_RATE = (
    f"{rounded_quotient('100 * total_margin', 'total_revenue', 2)} as margin_rate"
)


def with_customer_segment(buyers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``customer_segment``, assigning the top segment where the percent rank by ``total_spend`` is at most 0.10."""
    ranked = with_ranks(
        materialize(buyers), {"spend_rank": "total_spend"}, "customer_key", within
    )
    segment_expr = f"if(10 * (spend_rank - 1) <= ranked_rows - 1, '{TOP_SEGMENT}', '{STANDARD_SEGMENT}')"
    return ranked.selectExpr(*buyers.columns, f"{segment_expr} as customer_segment")


def customer_segmentation(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per buyer in ``customers``. Unmatched buyers are dropped after ranking, so they affect ranks."""
    buyers = sales.groupBy("customer_key").agg(
        *named_columns(
            total_spend=total(REVENUE), total_orders="count(distinct order_key)"
        )
    )
    profiles = customers.select(
        "customer_key", "gender", "age", "continent", "country", "state_code"
    )
    return (
        with_customer_segment(buyers)
        .join(profiles, "customer_key")
        .selectExpr(
            *profiles.columns,
            "total_spend",
            "total_orders",
            f"{rounded_quotient('total_spend', 'total_orders', 2)} as average_order_value",
            "customer_segment",
        )
    )


def delivery_logistics(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate by order month and store. The delay rate divides late *lines* by orders, so it can exceed 100%."""
    store_dim = stores.select(*STORE_COLUMNS, "state_name")
    delivered_lines = star_join(
        sales.filter("delivery_date is not null"),
        {"order_date": select_order_months(calendar)},
        LINE_KEY,
    )
    totals = delivered_lines.groupBy(*MONTH_COLUMNS, "store_key").agg(
        *named_columns(
            orders="count(distinct order_key)",
            lines="count(*)",
            days=f"sum({DELIVERY_DAYS})",
            late_lines=f"count_if({IS_LATE})",
        )
    )
    return totals.join(store_dim, "store_key").select(
        *MONTH_COLUMNS,
        *store_dim.columns,
        *named_columns(
            total_orders_delivered="orders",
            average_days_to_deliver=rounded_quotient("days", "lines", 1, precision=18),
            total_delayed_orders="late_lines",
            delay_rate_percentage=rounded_quotient(
                "100 * late_lines", "orders", 2, precision=18
            ),
        ),
    )


def sales_performance(
    sales: DataFrame, products: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate by order month, store, product label and currency. Products with the same label are combined.

    Lines are grouped by a numeric surrogate key for the label, which keeps long names out of the shuffles.
    """
    label_key_expr = f"min(product_key) over (partition by {quoted_names(PRODUCT_COLUMNS)}) as label_key"
    product_labels = products.selectExpr(
        "product_key", *PRODUCT_COLUMNS, label_key_expr
    )
    dimensions = {
        "product_key": product_labels.select("product_key", "label_key"),
        "order_date": select_order_months(calendar),
    }
    lines = star_join(sales, dimensions, LINE_KEY)
    group_keys = (*MONTH_COLUMNS, "store_key", "label_key", "currency_code")
    if estimate_size_bytes(sales) >= MIN_GATHERED_BYTES and all(
        map(fits_broadcast, dimensions.values())
    ):
        lines = repartition_if_balanced(lines, group_keys)
    lookups = {
        "label_key": product_labels.filter("product_key = label_key").drop(
            "product_key"
        ),
        "store_key": stores.select(*STORE_COLUMNS),
    }
    totals = star_join(
        lines.groupBy(*group_keys).agg(*named_columns(**SALES_TOTALS)),
        lookups,
        group_keys,
    )
    return totals.selectExpr(*SALES_GRAIN, *SALES_TOTALS, MARGIN_RATE)


def select_order_months(calendar: DataFrame) -> DataFrame:
    return calendar.selectExpr("calendar_date as order_date", *MONTH_COLUMNS)
