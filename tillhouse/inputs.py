"""Input tables for analyses, read from a directory of extracts or from a lake populated by the daily run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.copies import Bronze
from tillhouse.functions.dates import date_array
from tillhouse.history.store import History
from tillhouse.operators.versions import valid_on
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.loaded import LoadedTables
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.lake import Lake
from tillhouse.tables import LOAD_DATE, TABLES


class LakeTables(LoadedTables):
    """Tables backed by a lake's bronze layer. Up-to-date history tables are read instead, to avoid revalidating loads.

    Loads rejected by a run are skipped, unless they were merged anyway or ``with_refused`` is set.
    Erased keys are blanked everywhere except in the raw rows.
    """

    def __init__(self, bronze: Bronze, with_refused: bool = False):
        self.spark = bronze.lake.spark
        self._bronze = bronze
        self._with_refused = with_refused
        self._load_dates: dict[str, list[date]] = {}

    def raw(self, table: str) -> DataFrame:
        load_dates = self.load_dates(table)
        if not load_dates:
            return create_small_df(self.spark, [], TABLES[table].extract_ddl)
        return TABLES[table].renamed(self._bronze.extracts(table, load_dates))

    def load_dates(self, table: str) -> list[date]:
        if table not in self._load_dates:
            self._load_dates[table] = [
                day
                for day in self._bronze.load_dates(table)
                if self._is_served(table, day)
            ]
        return self._load_dates[table]

    def load(self, table: str, day: date) -> DataFrame | None:
        return (
            TABLES[table].renamed(self._bronze.read(table, day))
            if day in self.load_dates(table)
            else None
        )

    def accepted(self, table: str) -> DataFrame:
        """Return the accepted rows of all loads, exploding each history version over its load dates where possible."""
        history = self._history_if_complete(table)
        if history is None:
            return self._history(table).blank_erased(super().accepted(table))
        valid_dates_sql = (
            f"filter({date_array(self.load_dates(table))}, day -> {valid_on('day')})"
        )
        return history.versions().selectExpr(
            *history.table.columns, f"explode({valid_dates_sql}) as {LOAD_DATE}"
        )

    def current(self, table: str) -> DataFrame:
        history = self._history_if_complete(table)
        if history is None:
            return self._history(table).blank_erased(super().current(table))
        return history.open_versions().select(*history.table.columns)

    def versions(self, table: str) -> DataFrame:
        history = self._history_if_up_to_date(table)
        return (
            history.versions()
            if history
            else self._history(table).blank_erased(super().versions(table))
        )

    def _history(self, table: str) -> History:
        return History(self._bronze.lake, TABLES[table])

    def _history_if_complete(self, table: str) -> History | None:
        """Return the history if it is up to date and tracks every column, as required to reconstruct the loads."""
        return None if TABLES[table].tracked else self._history_if_up_to_date(table)

    def _history_if_up_to_date(self, table: str) -> History | None:
        history = self._history(table)
        merged_dates = history.load_dates()
        bronze_dates = self.load_dates(table)
        has_latest_load = all(
            history.holds(day, self._bronze.copy_id(table, day))
            for day in bronze_dates[-1:]
        )
        return (
            history
            if has_latest_load and set(bronze_dates) <= set(merged_dates)
            else None
        )

    def _is_served(self, table: str, day: date) -> bool:
        if self._with_refused or not self._bronze.is_refused(table, day):
            return True
        return self._history(table).copy_id(day) == self._bronze.copy_id(table, day)


def open_tables(
    spark: SparkSession, source_dir: str, with_refused: bool = False
) -> LoadedTables:
    """Open ``source_dir`` as a lake root if it has a bronze layer, otherwise as a directory of extracts.

    Only source data quality reports should set ``with_refused`` to include rejected loads.
    """
    bronze = Bronze(Lake.at(spark, source_dir))
    return (
        LakeTables(bronze, with_refused)
        if bronze.root.exists()
        else Extracts(spark, source_dir)
    )


def read_all_raw_loads(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read all raw loads of every table, including rejected loads."""
    return open_tables(spark, source_dir, with_refused=True).raw_of(TABLES)


def read_current_rows(
    spark: SparkSession, source_dir: str, *tables: str
) -> list[DataFrame]:
    """Read the current rows of each named table."""
    return open_tables(spark, source_dir).current_of(*tables)
