"""The root folder of the data lake's three layers, and catalog registration for their tables."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from tillhouse.functions.sql import quoted, text_literal
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.versioned import schema_ddl


@dataclass(frozen=True)
class Lake:
    """A data lake. ``prefix`` is prepended to every database name so that several lakes can share one catalog."""

    root: Folder
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, path: str, prefix: str = "") -> Lake:
        return cls(Folder(spark, path), prefix)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with a unique database prefix for a one-off rebuild."""
        return cls(create_scratch_folder(spark, "lake"), f"tmp_{uuid4().hex[:12]}_")

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table_name(self, database: str, table: str) -> str:
        return f"{_catalog_name(self.prefix + database)}.{_catalog_name(table)}"

    def create_database(self, database: str) -> None:
        """Create a database if it does not exist. Its location holds no data, so dropping it is safe."""
        location = text_literal((self.root / "_databases" / database).qualified())
        self.spark.sql(
            f"create database if not exists {_catalog_name(self.prefix + database)} location {location}"
        )

    def describe(self, name: str) -> dict:
        """Return a table's catalog metadata, such as its ``type`` and ``location``."""
        return json.loads(
            self.spark.sql(f"describe table extended {name} as json").collect()[0][0]
        )

    def register(self, database: str, table: str, folder: Folder, ddl: str) -> str:
        """Register a Parquet folder as an external table and return its name. No data is modified."""
        name = self.table_name(database, table)
        location = text_literal(folder.qualified())
        if self.spark.catalog.tableExists(name):
            if self.describe(name)["type"] != "EXTERNAL":
                raise ValueError(f"{name} exists and is not an external table")
            self.spark.sql(f"alter table {name} set location {location}")
            if schema_ddl(self.spark.table(name)) == ddl:
                return name
            self.spark.sql(f"drop table {name}")
        self.create_database(database)
        self.spark.sql(f"create table {name} ({ddl}) using parquet location {location}")
        return name

    def register_view(self, database: str, view: str, query: str) -> str:
        """Register ``query`` as a view and return its name. Used for tables that span several folders."""
        name = self.table_name(database, view)
        self.create_database(database)
        self.spark.sql(f"create or replace view {name} as {query}")
        return name


def _catalog_name(name: str) -> str:
    return quoted(re.sub(r"\W", "_", name, flags=re.ASCII))
