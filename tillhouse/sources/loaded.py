"""Views of the source tables used as input to every analysis.

A *load* is a full snapshot of a table for one ``load_date``. Its *accepted* rows are those left after
deduplicating identical rows and dropping rows with null or conflicting keys. A table's *current* rows are
the accepted rows of its latest load.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.screening import ROW_STRUCT, get_accepted_rows
from tillhouse.operators.versions import (
    VALIDITY_COLUMNS,
    source_column_exprs,
    build_versions,
)
from tillhouse.session import run_in_parallel
from tillhouse.tables import LOAD_DATE, TABLES


class LoadedTables(ABC):
    spark: SparkSession

    @abstractmethod
    def raw(self, table: str) -> DataFrame:
        """Return the raw rows of all loads, including ``load_date``."""

    @abstractmethod
    def load_dates(self, table: str) -> list[date]:
        """Return the table's load dates in ascending order, or an empty list if it was never extracted."""

    @abstractmethod
    def load(self, table: str, load_date: date) -> DataFrame | None:
        """Return the table snapshot for ``load_date``, or ``None`` if it wasn't extracted on that date."""

    def raw_of(self, tables: Collection[str]) -> dict[str, DataFrame]:
        return dict(
            zip(tables, run_in_parallel(self.spark, self.raw, tables), strict=True)
        )

    def all_load_dates(self, tables: Iterable[str]) -> list[date]:
        return sorted(
            set().union(*run_in_parallel(self.spark, self.load_dates, tables))
        )

    def latest_load(self, table: str) -> date | None:
        return max(self.load_dates(table), default=None)

    def latest(self, table: str) -> DataFrame:
        """Return the raw rows of the latest load without scanning the other loads."""
        load_date = self.latest_load(table)
        return (
            self.load(table, load_date)
            if load_date
            else self.raw(table).drop(LOAD_DATE)
        )

    def accepted(self, table: str) -> DataFrame:
        """Return the accepted rows of all loads, including ``load_date``."""
        spec = TABLES[table]
        return get_accepted_rows(
            spec.declared(self.raw(table), LOAD_DATE), [*spec.key, LOAD_DATE]
        )

    def current(self, table: str) -> DataFrame:
        spec = TABLES[table]
        return get_accepted_rows(spec.declared(self.latest(table)), spec.key)

    def current_of(self, *tables: str) -> list[DataFrame]:
        return run_in_parallel(self.spark, self.current, tables)

    def versions(self, table: str) -> DataFrame:
        """Return the table's change history across all loads."""
        spec = TABLES[table]
        versions = build_versions(
            spec.declared(self.raw(table), LOAD_DATE), spec, self.load_dates(table)
        )
        return versions.filter(f"{ROW_STRUCT} is not null").selectExpr(
            *source_column_exprs(spec), *VALIDITY_COLUMNS
        )
