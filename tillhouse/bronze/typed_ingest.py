"""Ingest with narrowing casts and report statistics and data loss for each cast column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.ingest import Copy, ingest, trial_lake
from tillhouse.functions.sql import quoted
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import create_small_df

NARROW_TYPES = {
    "sales": "quantity tinyint, net_price decimal(9,2)",
    "currency_exchange": "exchange_rate decimal(9,4)",
    "customer": "latitude decimal(38,2), zip_code int, street_address varchar(20)",
    "product": "product_code int",
}
REPORT_DDL = (
    "table_name string, load_date date, column_name string, stored_type string, row_count bigint, null_count bigint, "
    "truncated_values bigint, failed_values bigint, value_total double"
)


def bronze_typed_ingest(
    spark: SparkSession, source_dir: str, target_types: Mapping[str, str] = NARROW_TYPES
) -> DataFrame:
    """Ingest every load of every base table with ``target_types``, and profile each cast column per load.

    Statistics are queried from the registered catalog table. ``value_total`` sums numeric values or string lengths.
    """
    source = Extracts(spark, source_dir)
    tables = source.base_tables()

    def collect_column_stats(copy: Copy) -> list[tuple]:
        df = spark.table(lake.table_name(source.schema, copy.table_name))
        dtypes = dict(df.dtypes)
        stats = df.selectExpr(
            *(
                _column_stats_expr(quoted(column), dtypes[column])
                for column in copy.losses
            )
        ).first()
        return [
            (
                copy.table_name,
                copy.load_date,
                column,
                dtypes[column],
                row_count,
                null_count,
                *copy.losses[column],
                total,
            )
            for column, (row_count, null_count, total) in zip(
                copy.losses, stats, strict=True
            )
        ]

    report_rows = []
    with trial_lake(spark, source.schema, tables) as lake:
        for day in source.all_load_dates(tables):
            converted_copies = [
                copy
                for copy in ingest(source, lake, day, tables, target_types=target_types)
                if copy.losses
            ]
            report_rows += [
                row
                for rows in run_in_parallel(
                    spark, collect_column_stats, converted_copies
                )
                for row in rows
            ]
    return create_small_df(spark, report_rows, REPORT_DDL)


def _column_stats_expr(column: str, dtype: str) -> str:
    value_expr = f"length({column})" if dtype == "string" else column
    return f"struct(count(*), count_if({column} is null), coalesce(sum(try_cast({value_expr} as double)), 0D))"
