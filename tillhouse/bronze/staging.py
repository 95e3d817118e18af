"""Temporary staging views that expose a raw load's declared columns without persisting data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import hashed_key
from tillhouse.inputs import open_tables
from tillhouse.tables import SALES, SourceTable


def create_staging_view(raw_df: DataFrame, table: SourceTable) -> str:
    """Create or replace the temporary view ``stg_<table>`` over a raw load, and return its name."""
    staged_df = table.declared(raw_df)
    if table.hashed_key:
        staged_df = staged_df.selectExpr(
            f"{hashed_key(table.key)} as {table.hashed_key}", "*"
        )
    view_name = f"stg_{table.name}"
    staged_df.createOrReplaceTempView(view_name)
    return view_name


def staging_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest raw sales extract with its hashed line key. Duplicates and invalid keys are preserved."""
    return spark.table(
        create_staging_view(open_tables(spark, source_dir).latest("sales"), SALES)
    )
