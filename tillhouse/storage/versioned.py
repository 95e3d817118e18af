"""Versioned Parquet tables with atomic commits.

A job stages its output in new folders, then publishes a small numbered commit file that lists the folders
making up the table. Readers use the latest commit, so a job that fails before committing changes nothing and
can safely be rerun. Unchanged folders are referenced by the new commit rather than rewritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.functions.sql import quoted_names, quoted
from tillhouse.storage.files import INCOMING_PREFIX, REPLACED_PREFIX, Folder
from tillhouse.storage.frames import read_folders

PARTITION_COLUMN = "table_part"
DEFAULT_PARTITION = "whole"
COMMITS_DIR = "_editions"


@dataclass(frozen=True)
class TableCommit:
    """A committed version of a table. Number 0 represents a table that has never been written.

    ``parts`` maps partition names to folders, and ``notes`` holds commit metadata. ``widened`` indicates
    that the schema has evolved, so older partitions may lack some columns.
    """

    number: int = 0
    ddl: str = ""
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    widened: bool = False

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the folders of the given partitions (all by default), skipping any that don't exist."""
        return [
            self.parts[name]
            for name in (self.parts if parts is None else parts)
            if name in self.parts
        ]


def schema_ddl(rows: DataFrame) -> str:
    return ", ".join(
        f"{quoted(name)} {dtype}"
        for name, dtype in rows.dtypes
        if name != PARTITION_COLUMN
    )


class VersionedTable:
    def __init__(self, folder: Folder, ddl: str = ""):
        """``ddl`` is the table's schema until its first commit."""
        self.folder = folder
        self._editions = folder / COMMITS_DIR
        self._unwritten = TableCommit(ddl=ddl)

    def latest(self) -> TableCommit:
        commit_files = [
            name for name in self._editions.names() if name.endswith(".json")
        ]
        if not commit_files:
            return self._unwritten
        return TableCommit(**json.loads(self._editions.read_text(commit_files[-1])))

    def stage(
        self,
        rows: DataFrame,
        *partition_by: str,
        write: Callable[..., None] = Folder.write,
    ) -> str:
        """Write ``rows`` without committing them, and return their path relative to the table root."""
        staged_path = f"data/{uuid4().hex}"
        write(self.folder / staged_path, rows, *partition_by)
        return staged_path

    def stage_parts(
        self, rows: DataFrame, write: Callable[..., None] = Folder.write
    ) -> dict[str, str]:
        """Stage one folder per value of ``PARTITION_COLUMN``, in a single pass over ``rows``."""
        path = self.stage(rows, PARTITION_COLUMN, write=write)
        return {
            name: f"{path}/{PARTITION_COLUMN}={name}"
            for name in (self.folder / path).partitions(PARTITION_COLUMN)
        }

    def publish(
        self, base: TableCommit, ddl: str, parts: Mapping[str, str], **metadata
    ) -> TableCommit:
        """Commit ``parts`` as the next table version. Fails if another job has committed since ``base``."""
        schema_evolved = bool(base.parts) and (base.widened or base.ddl != ddl)
        commit = TableCommit(
            base.number + 1, ddl, dict(parts), metadata, schema_evolved
        )
        self._editions.publish_text(
            f"{commit.number:010d}.json", json.dumps(asdict(commit))
        )
        return commit

    def replace(
        self, rows: DataFrame, base: TableCommit | None = None, **metadata
    ) -> TableCommit:
        """Overwrite the table with ``rows``. Pass the commit they were derived from as ``base``."""
        return self.publish(
            base or self.latest(),
            schema_ddl(rows),
            {DEFAULT_PARTITION: self.stage(rows)},
            **metadata,
        )

    def replace_parts(
        self, base: TableCommit, parts: Iterable[str], rows: DataFrame, **metadata
    ) -> TableCommit:
        """Drop the partitions in ``parts`` and write ``rows``, partitioned by ``PARTITION_COLUMN``."""
        dropped = set(parts)
        retained = {
            name: folder for name, folder in base.parts.items() if name not in dropped
        }
        return self.publish(
            base, schema_ddl(rows), retained | self.stage_parts(rows), **metadata
        )

    def put(
        self,
        partition: str,
        rows: DataFrame,
        base: TableCommit | None = None,
        **metadata,
    ) -> TableCommit:
        """Add or overwrite a single partition, so that retries don't create duplicates."""
        base = base or self.latest()
        return self.publish(
            base,
            schema_ddl(rows),
            {**base.parts, partition: self.stage(rows)},
            **metadata,
        )

    def read_staged(self, folders: Iterable[str], ddl: str) -> DataFrame:
        return read_folders(
            self.folder.spark, [(self.folder / name).path for name in folders], ddl
        )

    def read(
        self, commit: TableCommit | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the table as of ``commit`` (the latest by default), optionally filtered to partitions in ``parts``."""
        commit = commit or self.latest()
        if not commit.ddl:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        return self.read_staged(commit.folders(parts), commit.ddl)

    def as_sql(
        self, commit: TableCommit | None = None, parts: Iterable[str] | None = None
    ) -> str:
        """Return a SQL query equivalent to ``read``, for use in a view definition."""
        commit = commit or self.latest()
        schema = StructType.fromDDL(commit.ddl)
        folders = commit.folders(parts)
        if not folders:
            nulls = (
                f"cast(null as {column.dataType.simpleString()}) as {quoted(column.name)}"
                for column in schema
            )
            return f"select {', '.join(nulls)} where false"
        path_glob = quoted(f"{self.folder.qualified()}/{{{','.join(folders)}}}")
        # Schema merging opens every file, so enable it only when the schema has evolved.
        options = " with (mergeSchema = true)" if commit.widened else ""
        return f"select {quoted_names(schema.names)} from parquet.{path_glob}{options}"

    def unused_folders(self) -> list[str]:
        """List folders left by old commits and failed jobs. They are safe to delete once no job is using the table."""
        referenced = set(self.latest().parts.values())
        unused = []
        for name in (self.folder / "data").names():
            staged_path = f"data/{name}"
            child_paths = [
                f"{staged_path}/{entry}"
                for entry in (self.folder / staged_path).names()
            ]
            if referenced.intersection(child_paths):
                unused += [
                    entry
                    for entry in child_paths
                    if f"/{PARTITION_COLUMN}=" in entry and entry not in referenced
                ]
            elif staged_path not in referenced:
                unused.append(staged_path)
        return [(self.folder / name).path for name in unused]


def leftovers(folder: Folder) -> Iterator[str]:
    """Yield the paths of staging, backup and unreferenced data folders under ``folder``.

    Nothing is deleted: the operator decides how long to retain old versions for long-running readers
    and rollback.
    """
    names = folder.subfolders()
    if COMMITS_DIR in names:
        yield from VersionedTable(folder).unused_folders()
        return
    for name in names:
        if name.startswith((INCOMING_PREFIX, REPLACED_PREFIX)):
            yield (folder / name).path
        elif not (folder / name).is_finished():
            yield from leftovers(folder / name)
