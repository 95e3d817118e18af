"""Test helpers for comparing results with reference SQL and building small extracts."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.plain_sql import render_plain_sql, prepend_ctes
from tillhouse.storage.frames import create_small_df
from tillhouse.tables import LOAD_DATE, TABLES, SourceTable

DAYS = [
    date(2024, 9, 16),
    date(2024, 10, 21),
    date(2024, 12, 2),
    date(2024, 12, 20),
    date(2025, 1, 1),
]
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "decimal(19,4)": pa.decimal128(19, 4),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: SourceTable, rows: Iterable[dict]) -> None:
    """Write a Parquet extract. Omitted columns are null, and the load date defaults to the last of ``DAYS``."""
    columns = {**table.columns, LOAD_DATE: "date"}
    schema = pa.schema(
        [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([{LOAD_DATE: DAYS[-1], **row} for row in rows], schema),
        path,
    )


def write_extracts(
    folder: Path, erased: Iterable[int | None] = (), **tables: list[dict]
) -> str:
    """Write an extract for every source table to ``folder``. Omitted tables are empty."""
    for name, table in TABLES.items():
        write_rows(folder / f"raw_{name}.parquet", table, tables.get(name, []))
    catalog_rows = [("dbo", name, "BASE TABLE") for name in TABLES] + [
        ("dbo", "v", "VIEW"),
        ("old", "x", "BASE TABLE"),
    ]
    catalog = [
        dict(zip(("table_schema", "table_name", "table_type"), row))
        for row in catalog_rows
    ]
    pq.write_table(pa.Table.from_pylist(catalog), folder / "source_catalog.parquet")
    pq.write_table(
        pa.table({"customer_key": pa.array(erased, pa.int64())}),
        folder / "erasure_requests.parquet",
    )
    return str(folder)


def make_source_df(
    spark: SparkSession, table: SourceTable, rows: Iterable[dict], dated: bool = False
) -> DataFrame:
    """Create a DataFrame with the source table's schema, filling omitted columns with null."""
    columns = [*table.columns, LOAD_DATE] if dated else table.columns
    values = [[row.get(column) for column in columns] for row in rows]
    return create_small_df(spark, values, table.extract_ddl if dated else table.ddl)


def failing(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail at execution time."""
    return df.filter("assert_true(spark_partition_id() < 0) is null")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_counts = Counter(
        row.task for row in df.selectExpr("*", "spark_partition_id() as task").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's job metrics on exit: rows ``read``, ``shuffled`` and ``written``, and ``shuffled_bytes``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session Spark may have evicted skipped stages from the status store. They did no work.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        totals.update(
            shuffled=metrics.shuffleWriteRecords(), written=metrics.outputRecords()
        )
        totals.update(
            shuffled_bytes=metrics.shuffleWriteBytes(), read=metrics.inputRecords()
        )


def connect_duckdb(folder: str, loads: str = "true") -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with views over the extracts, filtering raw tables by the ``loads`` predicate."""
    connection = duckdb.connect()
    for name in ("source_catalog", "erasure_requests"):
        connection.sql(f"create view {name} as from '{folder}/{name}.parquet'")
    for name in TABLES:
        connection.sql(
            f"create view raw_{name} as from '{folder}/raw_{name}.parquet' where {loads}"
        )
    return connection


def query_duckdb(folder: str, statement: str, loads: str = "true") -> list[tuple]:
    """Run a statement in DuckDB and return its rows. It may reference the library's SQL files as CTEs."""
    return connect_duckdb(folder, loads).sql(prepend_ctes(statement)).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark: SparkSession, job: Callable, folder: str) -> None:
    actual_df = job(spark, folder)
    expected = connect_duckdb(folder).sql(render_plain_sql(job))
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df.collect(), expected.fetchall())


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
