"""Revenue reconciliation between the source extract and the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import REVENUE, sum_or_zero
from tillhouse.functions.sql import named_columns
from tillhouse.marts.publish import SALES_MART, build_marts
from tillhouse.operators.joins import star_join
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.loaded import LoadedTables
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.tables import LINE_KEY, SALES

UNMATCHED_COLUMNS = ("without_product", "without_store", "without_date")


def build_revenue_bridge(source: LoadedTables, sales_mart: DataFrame) -> DataFrame:
    """Reconcile revenue per currency from the latest raw sales load to the mart. ``unexplained`` should be 0.

    ``screened_out`` is revenue from duplicate rows and rows with null or conflicting keys. A line missing several
    dimensions is attributed to the first. ``counted_again`` is join fan-out from duplicate calendar dates.
    """
    revenue_components = union_by_name(
        [
            SALES.declared(source.latest("sales")).selectExpr(
                "currency_code", f"{REVENUE} as extracted"
            ),
            _split_revenue_by_join_outcome(
                *source.current_of("sales", "product", "store", "date")
            ),
            sales_mart.selectExpr("currency_code", "total_revenue as reported"),
        ]
    )
    amount_columns = [
        name for name in revenue_components.columns if name != "currency_code"
    ]
    totals = revenue_components.groupBy("currency_code").agg(
        *named_columns(**{name: sum_or_zero(name) for name in amount_columns})
    )
    return totals.selectExpr(
        "currency_code",
        "extracted",
        "extracted - accepted as screened_out",
        *UNMATCHED_COLUMNS,
        "counted_again",
        "reported",
        f"reported - counted_again + {' + '.join(UNMATCHED_COLUMNS)} - accepted as unexplained",
    )


def _split_revenue_by_join_outcome(
    sales: DataFrame, products: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each accepted line's revenue, with columns for the amounts the mart's joins drop or duplicate."""
    lookups = {
        "product_key": products.selectExpr("product_key", "true as has_product"),
        "store_key": stores.selectExpr("store_key", "true as has_store"),
        "order_date": calendar.groupBy(*named_columns(order_date="calendar_date")).agg(
            *named_columns(calendar_rows="count(*)")
        ),
    }
    return star_join(sales, lookups, LINE_KEY, "left").select(
        "currency_code",
        *named_columns(
            accepted=REVENUE,
            without_product=f"if(has_product is null, {REVENUE}, null)",
            without_store=f"if(has_product and has_store is null, {REVENUE}, null)",
            without_date=f"if(has_product and has_store and calendar_rows is null, {REVENUE}, null)",
            counted_again=f"if(has_product and has_store and calendar_rows > 1, (calendar_rows - 1) * {REVENUE}, null)",
        ),
    )


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales mart and reconcile its revenue against the raw extract, itemising the differences."""
    source = Extracts(spark, source_dir)
    (sales_mart,) = build_marts(source, Lake.temporary(spark), [SALES_MART])
    return build_revenue_bridge(source, sales_mart)
