"""Check that writes to folders and tables are atomic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, failing, collect_sorted, work_done
from tillhouse.session import run_in_parallel
from tillhouse.storage.frames import has_same_rows, create_small_df
from tillhouse.storage.scratch import CHECKPOINT_DIR_SETTING, computed_once, materialize
from tillhouse.storage.versioned import PARTITION_COLUMN, VersionedTable, leftovers


def test_has_same_rows_short_circuits_on_row_count_mismatch(spark):
    smaller_df, larger_df = (
        spark.range(row_count).selectExpr("id div (id - id) as unreadable")
        for row_count in (2, 3)
    )
    assert not has_same_rows(smaller_df, larger_df)


@pytest.mark.parametrize(("length", "passes"), [(1000, 3), (1001, 1)])
def test_folder_replace_counts_new_rows_without_extra_scan(spark, lake, length, passes):
    lake.root.replace("copy", spark.range(1000))
    df = materialize(spark.range(length))
    with work_done(spark) as metrics:
        lake.root.replace("copy", df)
    assert metrics["read"] == length + passes * 1000


def test_folder_is_replaced_only_when_rows_differ(spark, lake):
    edge_cases = [
        (None, None, None),
        ("a", None, float("nan")),
        ("a", None, float("nan")),
    ]
    datasets = [
        edge_cases,
        [*edge_cases[:2], edge_cases[0]],
        [*edge_cases[:2], (None, "a", float("nan"))],
        edge_cases,
        edge_cases[:2],
        [],
        edge_cases[:1],
    ]
    target, files = lake.root / "copy", None
    for rows in datasets:
        lake.root.replace(
            "copy",
            create_small_df(spark, rows, "home string, work string, weight double"),
        )
        assert target.data_files() != files
        files = target.data_files()
        lake.root.replace(
            "copy",
            create_small_df(
                spark, rows[::-1], "home string, work string, weight double"
            ),
        )
        lake.root.replace("copy", spark.read.parquet(target.path).repartition(2))
        assert target.data_files() == files
        assert_same_rows(spark.read.parquet(target.path).collect(), rows)


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = VersionedTable(lake.root / "numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(failing(spark.range(5)))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_reads_have_snapshot_isolation(spark, lake):
    table = VersionedTable(lake.root / "numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(9))
    assert (snapshot_df.count(), table.read().count()) == (2, 9)


def test_write_from_stale_base_version_fails(spark, lake):
    table = VersionedTable(lake.root / "numbers")
    base_version = table.replace(spark.range(1))
    table.replace(spark.range(2), base_version)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(3), base_version)
    assert table.read().count() == 2


def test_leftovers_lists_exactly_the_replaced_folders(spark, lake):
    table = VersionedTable(lake.root / "gold" / "numbers")
    first_version = table.replace_parts(
        table.latest(), [], spark.range(3).selectExpr("id", f"id as {PARTITION_COLUMN}")
    )
    table.replace_parts(
        first_version,
        ["0", "1"],
        spark.range(7, 8).selectExpr("id", f"1 as {PARTITION_COLUMN}"),
    )
    for row_count in (1, 2):
        (lake.root / "raw").replace("copy", spark.range(row_count))

    assert collect_sorted(table.read()) == [(2,), (7,)]
    assert sorted(
        collect_sorted(spark.read.parquet(f"{path}/*")) for path in leftovers(lake.root)
    ) == [[(0,)], [(0,)], [(1,)]]


def test_view_reflects_table_partitions_including_empty_table(spark, lake):
    table = VersionedTable(lake.root / "numbers")
    for number in (1, 2):
        table.put(f"part {number}", spark.range(number))
    assert collect_sorted(
        spark.table(lake.register_view("sums", "numbers", table.as_sql()))
    ) == [(0,), (0,), (1,)]
    table.publish(table.latest(), table.latest().ddl, {})
    empty_df = spark.table(lake.register_view("sums", "numbers", table.as_sql()))
    assert empty_df.isEmpty() and empty_df.dtypes == [("id", "bigint")]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert df.count() == 3
    assert all(f"/{Path(checkpoint_dir).name}/" in file for file in df.inputFiles())


def test_computed_once_preserves_partitions_and_unpersists_on_failure(spark):
    with pytest.raises(InterruptedError), computed_once(
        spark.range(90, numPartitions=30)
    ) as df:
        assert df.storageLevel.useDisk and not df.storageLevel.useMemory
        assert df.selectExpr("spark_partition_id()").distinct().count() == 30
        raise InterruptedError
    assert not df.storageLevel.useDisk


def test_register_does_not_change_managed_table_location(spark, lake):
    lake.create_database("sales")
    spark.range(3).write.saveAsTable(lake.table_name("sales", "kept"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.register("sales", "kept", lake.root / "elsewhere", "`id` bigint")
    assert spark.table(lake.table_name("sales", "kept")).count() == 3


def test_run_in_parallel_runs_all_tasks_and_reports_every_failure(spark, caplog):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda divisor: results.append(1 / divisor), [*range(20), None]
        )
    assert len(results) == 19 and "TypeError" in caplog.text
