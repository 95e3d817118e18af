"""A denormalized sales table for reporting tools that don't support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.copies import Bronze
from tillhouse.functions.dates import ORDER_MONTH
from tillhouse.functions.money import MARGIN, REVENUE, cast_money
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import LakeTables, read_current_rows
from tillhouse.operators.joins import star_join
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.versioned import DEFAULT_PARTITION, VersionedTable, schema_ddl
from tillhouse.tables import LINE_KEY

INPUT_TABLES = ("sales", "product", "store", "customer", "date")


class RowCountError(RuntimeError):
    """Raised when an export's row count shows that sales lines were dropped or duplicated."""


def denormalize_sales(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Return one row per sales line. Unmatched attributes are null; duplicate dates use the lowest ``date_key``."""
    calendar_by_date = calendar.groupBy(*named_columns(order_date="calendar_date"))
    dimensions = {
        "customer_key": customers.selectExpr(
            "customer_key", "gender", "country as customer_country"
        ),
        "product_key": products.select(
            "product_key", "product_name", "brand", "category_name"
        ),
        "store_key": stores.selectExpr("store_key", "country_name as store_country"),
        "order_date": calendar_by_date.agg(
            *named_columns(working_day="min_by(working_day, date_key)")
        ),
    }
    return star_join(sales, dimensions, LINE_KEY, "left").selectExpr(
        *LINE_KEY,
        "order_date",
        f"{ORDER_MONTH} as order_month",
        "working_day",
        "product_name",
        "brand",
        "category_name",
        "store_country",
        "gender",
        "customer_country",
        "currency_code",
        "quantity",
        f"{cast_money(REVENUE)} as revenue",
        f"{cast_money(MARGIN)} as margin",
    )


def export_wide_sales(
    target: VersionedTable, sales: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Overwrite the export, partitioned by order month, after validating its row count against ``sales``."""
    base_commit = target.latest()
    lines = materialize(sales.drop("delivery_date", "unit_price", "exchange_rate"))
    wide_df = denormalize_sales(lines, *dimensions)
    # Unlike a repartition, a rebalance splits a month that is too large for one task.
    staged = target.stage(wide_df.hint("rebalance", "order_month"), "order_month")
    staged_df = target.read_staged([staged], schema_ddl(wide_df))
    expected_count = lines.count()
    actual_count = staged_df.count()
    if actual_count != expected_count:
        raise RowCountError(
            f"the export has {actual_count} rows for {expected_count} sales lines"
        )
    target.publish(
        base_commit,
        schema_ddl(wide_df),
        {DEFAULT_PARTITION: staged} if actual_count else {},
    )
    return staged_df.select(*wide_df.columns)


def export_from_lake(bronze: Bronze) -> str:
    """Rebuild the export from the lake's current rows and register it as the view ``exports.sales``."""
    target = VersionedTable(bronze.lake.root / "exports" / "sales")
    export_wide_sales(target, *LakeTables(bronze).current_of(*INPUT_TABLES))
    return bronze.lake.register_view("exports", "sales", target.as_sql())


def sales_star_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every current sales line with its product, store, customer and calendar attributes."""
    target = VersionedTable(create_scratch_folder(spark, "export"))
    return export_wide_sales(
        target, *read_current_rows(spark, source_dir, *INPUT_TABLES)
    )
