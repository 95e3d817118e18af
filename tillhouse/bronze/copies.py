"""Store raw copies at ``bronze/yyyyMMdd/schema.table.parquet`` and register them as external tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from hashlib import sha1

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillhouse.functions.dates import folder_day, format_folder_date
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import schema_ddl
from tillhouse.tables import LOAD_DATE, SOURCE_SCHEMA

POLICIES = ("first", "latest")
REJECTED_MARKER = "_REFUSED"
LOAD_DATE_FROM_PATH = (
    "to_date(left(substring_index(_metadata.file_path, '/', -3), 8), 'yyyyMMdd')"
)


class Bronze:
    """Storage for the raw copies of one source schema. Partially written copies are treated as missing."""

    def __init__(self, lake: Lake, schema: str = SOURCE_SCHEMA):
        self.lake = lake
        self.schema = schema
        self.root = lake.root / "bronze"

    def copy_path(self, table: str, day: date) -> str:
        """Return the copy's path relative to the bronze root."""
        if "/" in self.schema + table:
            raise ValueError(f"{self.schema}.{table} can't be used as a folder name")
        return f"{format_folder_date(day)}/{self.schema}.{table}.parquet"

    def folder(self, table: str, day: date) -> Folder:
        return self.root / self.copy_path(table, day)

    def has_copy(self, table: str, day: date) -> bool:
        """Return whether a complete copy exists, first recovering any swap interrupted between its two renames."""
        if self.folder(table, day).is_finished():
            return True
        (self.root / format_folder_date(day)).finish_swaps()
        return self.folder(table, day).is_finished()

    def copy_id(self, table: str, day: date) -> str:
        """Return a hash of the copy's file listing.

        Every write generates new file names, so the hash changes when the copy is overwritten with different rows.
        """
        return sha1(repr(self._finished(table, day).data_files()).encode()).hexdigest()[
            :16
        ]

    def refuse(self, table: str, day: date, reason: str) -> None:
        """Mark a copy as rejected for downstream use. The marker is in its folder, so replacing the copy clears it."""
        if not self.is_refused(table, day):
            self._finished(table, day).publish_text(REJECTED_MARKER, reason)

    def is_refused(self, table: str, day: date) -> bool:
        return self.folder(table, day).exists(REJECTED_MARKER)

    def days(self) -> list[date]:
        """Return the ingestion dates across all tables, in ascending order."""
        return list(filter(None, map(folder_day, self.root.names())))

    def load_dates(self, table: str, after: date = date.min) -> list[date]:
        return [day for day in self.days() if day > after and self.has_copy(table, day)]

    def write(self, table: str, day: date, df: DataFrame) -> None:
        """Write the copy for ``day``, overwriting an existing one if it differs. Other days are unaffected."""
        day_folder, name = self.copy_path(table, day).split("/")
        (self.root / day_folder).replace(name, df)

    def read(self, table: str, day: date) -> DataFrame:
        return self.lake.spark.read.parquet(self._finished(table, day).path)

    def load(self, table: str, day: date) -> DataFrame | None:
        return self.read(table, day) if self.has_copy(table, day) else None

    def extracts(self, table: str, days: Iterable[date]) -> DataFrame:
        """Union the copies for ``days``, adding a ``load_date`` column. Copies with the same schema share a scan."""
        paths_by_schema: dict[StructType, list[str]] = {}
        for schema, folders in _group_by_compatible_schema(
            [self._finished(table, day) for day in days]
        ):
            paths_by_schema.setdefault(schema, []).extend(
                folder.path for folder in folders
            )
        return union_by_name(
            self.lake.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn(LOAD_DATE, expr(LOAD_DATE_FROM_PATH))
            for schema, paths in paths_by_schema.items()
        )

    def register(
        self, table: str, day: date, policy: str = "latest", ddl: str | None = None
    ) -> str:
        """Register a complete copy as the external table ``schema.table``, and return that name.

        The 'latest' policy repoints the table to this copy, while 'first' leaves an existing table unchanged.
        The schema is inferred from the files unless ``ddl`` is provided.
        """
        if policy not in POLICIES:
            raise ValueError(
                f"policy must be one of {', '.join(POLICIES)}, not {policy}"
            )
        folder = self._finished(table, day)
        qualified_name = self.lake.table_name(self.schema, table)
        if policy == "first" and self.lake.spark.catalog.tableExists(qualified_name):
            return qualified_name
        return self.lake.register(
            self.schema, table, folder, ddl or schema_ddl(self.read(table, day))
        )

    def _finished(self, table: str, day: date) -> Folder:
        if not self.has_copy(table, day):
            raise FileNotFoundError(
                f"no finished copy at {self.folder(table, day).path}"
            )
        return self.folder(table, day)


def _group_by_compatible_schema(
    folders: list[Folder],
) -> Iterator[tuple[StructType, list[Folder]]]:
    """Yield groups of consecutive folders with their merged schema, sampling one file per folder.

    A group is split only when column types conflict.
    """
    sample_paths = [
        (folder / min(folder.data_files(), default="")).path for folder in folders
    ]
    try:
        yield folders[0].spark.read.option("mergeSchema", "true").parquet(
            *sample_paths
        ).schema, folders
    except (Py4JJavaError, PySparkException) as exc:
        if len(folders) == 1 or "CANNOT_MERGE" not in str(exc):
            raise
        yield from _group_by_compatible_schema(folders[: len(folders) // 2])
        yield from _group_by_compatible_schema(folders[len(folders) // 2 :])
