"""Parquet storage bucketed by key, so that later joins on that key avoid a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from tillhouse.functions.sql import quoted_names, text_literal
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake

WORK_DATABASE = "work"


@dataclass(frozen=True)
class BucketedStore:
    lake: Lake
    key: tuple[str, ...]
    count: int

    def write(self, folder: Folder, df: DataFrame, *partition_by: str) -> None:
        """Like ``Folder.write``, but bucketed. Input shuffled by key into ``count`` partitions yields one file each."""
        writer = df.write.bucketBy(self.count, *self.key).partitionBy(*partition_by)
        with self._borrowed_name() as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=folder.qualified(),
                compression="snappy",
            )

    def read(self, folder: Folder, ddl: str) -> DataFrame:
        with self._borrowed_name() as table_name:
            self.lake.spark.sql(
                f"create table {table_name} ({ddl}) using parquet clustered by ({quoted_names(self.key)}) "
                f"into {self.count} buckets location {text_literal(folder.qualified())}"
            )
            return self.lake.spark.table(table_name)

    @contextmanager
    def _borrowed_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark stores bucketing metadata only in the catalog. The table is external, so dropping it keeps its files.
        """
        self.lake.create_database(WORK_DATABASE)
        table_name = self.lake.table_name(WORK_DATABASE, f"buckets_{uuid4().hex}")
        try:
            yield table_name
        finally:
            self.lake.spark.sql(f"drop table if exists {table_name}")
