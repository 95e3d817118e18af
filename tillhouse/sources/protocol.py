"""Data source interfaces required by the daily jobs."""

from __future__ import annotations

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

# Timeout in seconds for reading one table from a source.
SOURCE_TIMEOUT = 2 * 3600


class LoadReader(Protocol):
    def load(self, table: str, load_date: date) -> DataFrame | None:
        """Return the full table snapshot for ``load_date``, or ``None`` if there is no such load."""


class Source(LoadReader, Protocol):
    schema: str

    def base_tables(self) -> list[str]:
        """Return the names of the schema's base tables, as listed by the source."""
