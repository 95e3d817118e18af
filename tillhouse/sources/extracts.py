"""Reader for a folder of archived full extracts.

Each source table T is stored in ``raw_T.parquet`` (a file or a folder) with an added ``load_date`` column.
``source_catalog.parquet`` lists the source tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import date_literal, text_literal
from tillhouse.sources.loaded import LoadedTables
from tillhouse.storage.files import Folder
from tillhouse.tables import LOAD_DATE, SOURCE_SCHEMA


class Extracts(LoadedTables):
    def __init__(self, spark: SparkSession, path: str, schema: str = SOURCE_SCHEMA):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)
        self._raw: dict[str, DataFrame] = {}
        self._load_dates: dict[str, list[date]] = {}

    def base_tables(self) -> list[str]:
        """List this schema's tables from the source catalog, excluding views."""
        catalog = self.spark.read.parquet(
            (self._folder / "source_catalog.parquet").path
        )
        tables_df = catalog.filter(
            f"table_schema = {text_literal(self.schema)} and table_type = 'BASE TABLE'"
        )
        return sorted(
            {row.table_name for row in tables_df.select("table_name").collect()}
        )

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = self.spark.read.parquet(
                (self._folder / _file_name(table)).path
            )
        return self._raw[table]

    def load_dates(self, table: str) -> list[date]:
        if table not in self._load_dates:
            extract_exists = self._folder.exists(_file_name(table))
            date_rows = (
                self.raw(table).select(LOAD_DATE).distinct().collect()
                if extract_exists
                else []
            )
            self._load_dates[table] = sorted(row[0] for row in date_rows)
        return self._load_dates[table]

    def load(self, table: str, load_date: date) -> DataFrame | None:
        if load_date not in self.load_dates(table):
            return None
        return (
            self.raw(table)
            .filter(f"{LOAD_DATE} = {date_literal(load_date)}")
            .drop(LOAD_DATE)
        )


def _file_name(table: str) -> str:
    return f"raw_{table}.parquet"
