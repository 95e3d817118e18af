"""Tests for account erasure, raw load archiving and file compaction. None deletes files from a persistent lake."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import (
    DAYS,
    assert_same_rows,
    make_source_df,
    collect_sorted,
    work_done,
)
from tillhouse.bronze import archive
from tillhouse.bronze.archive import Archive, ArchiveMismatchError
from tillhouse.bronze.copies import Bronze
from tillhouse.cli import main
from tillhouse.history.store import History
from tillhouse.inputs import open_tables
from tillhouse.marts.publish import CUSTOMER_MART, read_mart, rebuild_mart
from tillhouse.plans import erasure
from tillhouse.storage.compaction import compact
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.tables import CUSTOMER, SALES

FIRST, SECOND, THIRD, FOURTH = DAYS[:4]


def list_parquet_files(folder: Folder) -> set[Path]:
    return set(Path(folder.qualified().removeprefix("file:")).rglob("part-*.parquet"))


def stop(*_, **__):
    raise InterruptedError


def test_erased_values_are_purged_from_all_files_and_not_restored_by_later_loads(
    spark, monkeypatch
):
    erased = {"customer_key": 1, "country": "secret"}
    other = {"customer_key": 2, "country": "open"}
    daily_rows = [
        erased,
        other,
        erased | {"customer_key": None},
        other | {"customer_key": None},
    ]
    rows = [
        row | {"city": str(day), "load_date": day} for day in DAYS for row in daily_rows
    ]
    loads = make_source_df(
        spark, CUSTOMER, [*rows, erased | {"load_date": FOURTH}], dated=True
    )
    lake = Lake.temporary(spark)
    requests = create_small_df(spark, [(1,), (1,), (None,), (99,)], "customer_key int")
    history = History(lake, CUSTOMER)
    history.catch_up(loads, [FIRST, SECOND])
    sale = {
        "order_key": 1,
        "line_number": 1,
        "customer_key": 1,
        "quantity": 1,
        "net_price": 5,
    }
    History(lake, SALES).apply(make_source_df(spark, SALES, [sale]), FIRST)
    rebuild_mart(lake, CUSTOMER_MART)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasure, "rebuild_mart", stop)
        erasure.erase_customers(lake, requests, loads)
    assert read_mart(lake, CUSTOMER_MART).count() == 1
    assert erasure.erase_customers(lake, requests, loads) == []
    assert read_mart(lake, CUSTOMER_MART).select(
        "country", "total_spend"
    ).collect() == [(None, 5)]
    assert not history.erase(requests, loads)

    history.catch_up(loads, [THIRD, DAYS[4]])
    history.backfill(loads, FOURTH)
    intervals = (
        history.versions().filter("customer_key = 1").select("valid_from", "valid_to")
    )
    assert collect_sorted(intervals) == [(FIRST, FOURTH), (DAYS[4], None)]
    assert history.quarantine().count() == 2 * len(DAYS) + 2
    stored_df = spark.read.schema("country string").parquet(
        *map(str, list_parquet_files(lake.root))
    )
    assert {row.country for row in stored_df.collect()} == {None, "open"}


def test_erasure_in_persistent_lake_fails_until_old_folders_are_deleted(
    spark, lake, run, tmp_path
):
    Bronze(lake).write(
        "customer",
        FIRST,
        make_source_df(spark, CUSTOMER, [{"customer_key": 0, "city": "Lyon"}]),
    )
    run("snapshot", "--tables", "customer", "--run-date", FIRST)
    spark.range(1).toDF("customer_key").write.parquet(str(tmp_path / "requests"))
    _, old_folder = run("erase", "--requests", tmp_path / "requests", status=1).split()
    assert spark.read.parquet(old_folder).first().city == "Lyon"
    assert (
        spark.table(lake.table_name("snapshots", "customer_snapshot")).first().city
        is None
    )
    assert open_tables(spark, lake.root.path).current("customer").first().city is None


def test_archive_restores_every_load_exactly(spark, monkeypatch):
    monkeypatch.setattr(archive, "COPIES_PER_ARRAY", 2)
    bronze = Bronze(Lake.temporary(spark))
    edge_cases = [("a ", float("nan")), (None, None)]
    loads = {
        FIRST: create_small_df(
            spark, [*edge_cases * 5, ("a", 1.0)], "label string, weight double"
        ),
        SECOND: create_small_df(spark, [], "label string, weight double"),
        THIRD: create_small_df(
            spark,
            [(*row, None) for row in edge_cases],
            "label string, weight double, added int",
        ),
        FOURTH: create_small_df(spark, edge_cases, "label string, weight double"),
    }
    for day, df in loads.items():
        bronze.write("items", day, df)
    items_archive = Archive(bronze, "items")
    latest_files = list_parquet_files(bronze.folder("items", FOURTH))
    assert items_archive.take_expired(retention_days=18) == [] and bronze.load_dates(
        "items"
    ) == [THIRD, FOURTH]
    items_archive.take_expired(retention_days=17)

    assert (
        items_archive.stored.read().count() == 3
        and list_parquet_files(bronze.root) == latest_files
    )
    for day in items_archive.load_dates():
        assert_same_rows(items_archive.restore(day).collect(), loads[day].collect())


def test_persistent_copy_is_listed_for_removal_only_after_archive_verification(
    spark, lake, run, monkeypatch
):
    for day in (FIRST, THIRD):
        Bronze(lake).write("store", day, spark.range(41, 43))
    with monkeypatch.context() as patch, pytest.raises(ArchiveMismatchError):
        patch.setattr(archive, "_restored", lambda *_: spark.range(41, 42))
        run("archive", "--tables", "store")
    assert Archive(Bronze(lake), "store").load_dates() == []

    assert run("archive", "--tables", "store").split()[1:] == [
        Bronze(lake).folder("store", FIRST).path
    ]
    files = list_parquet_files(lake.root)
    run("archive", "--tables", "store")
    assert list_parquet_files(lake.root) == files and Bronze(lake).has_copy(
        "store", FIRST
    )
    assert "42" in run("restore", "--name", "store", "--run-date", FIRST)


def test_expired_loads_are_verified_in_single_archive_scan(spark, lake):
    for day in DAYS[:4]:
        Bronze(lake).write("items", day, spark.range(1000))
    with work_done(spark) as metrics:
        expired = Archive(Bronze(lake), "items").take_expired(retention_days=0)
    assert len(expired) == 3 and metrics["read"] == 2 * 3 * 1000 + 1000


@pytest.mark.parametrize(("expired", "most_shuffled"), [(1, 1), (2, 2), (4, 6)])
def test_archiving_does_not_shuffle_every_load_twice(
    spark, lake, expired, most_shuffled
):
    df = spark.range(1500, numPartitions=1).selectExpr("if(id < 999, id, null) as id")
    for day in DAYS[: expired + 1]:
        Bronze(lake).write("items", day, df)
    items_archive = Archive(Bronze(lake), "items")
    with work_done(spark) as metrics:
        items_archive.take_expired(retention_days=0)
    assert (
        metrics["written"] == 1000
        and metrics["shuffled"] < (most_shuffled + 0.1) * 1000
    )
    assert collect_sorted(items_archive.restore(FIRST)) == collect_sorted(df)


def test_archive_with_swapped_load_dates_is_not_published(spark, lake, monkeypatch):
    for i, day in enumerate(DAYS[:3]):
        Bronze(lake).write("items", day, spark.range(i, i + 2))
    original_merge = archive._merged
    swap = f"(day, times) -> if(day = date'{FIRST}', date'{SECOND}', date'{FIRST}')"
    swapped_expr = f"transform_keys({archive.OCCURRENCES_COLUMN}, {swap}) as {archive.OCCURRENCES_COLUMN}"
    monkeypatch.setattr(
        archive,
        "_merged",
        lambda *args: original_merge(*args).selectExpr("id", swapped_expr),
    )
    with pytest.raises(ArchiveMismatchError):
        Archive(Bronze(lake), "items").take_expired(retention_days=0)
    assert Archive(Bronze(lake), "items").load_dates() == []


def test_archive_restores_backlog_with_schema_drift_after_load_is_replaced(spark, lake):
    bronze = Bronze(lake)
    edge_cases = [(None, None), (None, None), (1, "a"), (1, "A")]
    loads = [
        create_small_df(spark, edge_cases, "id int, label string"),
        create_small_df(spark, edge_cases * 2, "id bigint, label string"),
        create_small_df(spark, [], "id int, label string"),
        create_small_df(
            spark,
            [(*row, 0.5) for row in edge_cases],
            "id int, label string, weight double",
        ),
    ]
    for day, df in zip(DAYS, [*loads, loads[0]], strict=True):
        bronze.write("items", day, df)
    items_archive = Archive(bronze, "items")
    items_archive.take_expired(retention_days=0)
    loads[0] = create_small_df(
        spark, [edge_cases[0], (2, None)], "id int, label string"
    )
    bronze.write("items", FIRST, loads[0])
    items_archive.take_expired(retention_days=0)

    assert items_archive.stored.read().count() == 7
    for day, df in zip(items_archive.load_dates(), loads, strict=True):
        assert items_archive.restore(day).dtypes == df.dtypes
        assert_same_rows(items_archive.restore(day).collect(), df.collect())


def append_three_times(table: Folder) -> list[tuple]:
    """Append three files each to partitions 'a b+c' and null, and one to 'once'. Return the table's sorted rows."""
    for batch in range(3):
        kind_expr = f"case id % 3 when 0 then 'a b+c' when 1 then if({batch} = 0, 'once', null) end as kind"
        df = table.spark.range(600, numPartitions=1).selectExpr(
            "nullif(id % 7, 0) as amount", kind_expr
        )
        df.write.mode("append").partitionBy("kind").parquet(table.path)
    return collect_sorted(table.spark.read.parquet(table.path))


def test_compaction_rewrites_only_fragmented_partitions(spark):
    table = create_scratch_folder(spark, "table")
    rows = append_three_times(table)
    untouched_files = list_parquet_files(table / "kind=once")
    assert compact(table, "kind") == []
    files = list_parquet_files(table)
    assert (
        len(files) == 3
        and untouched_files <= files
        and collect_sorted(spark.read.parquet(table.path)) == rows
    )
    compact(table, "kind")
    assert list_parquet_files(table) == files


def test_interrupted_compaction_completes_on_next_run(spark, lake, monkeypatch, capsys):
    table, move = lake.root / "table", Folder.move_to
    rows = append_three_times(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Folder,
            "move_to",
            lambda src, dst: (stop if "/kind=" in dst.path else move)(src, dst),
        )
        compact(table, "kind")
    assert main(["compact", "--folder", table.path, "--partition-column", "kind"]) == 0
    assert "_replaced-" in capsys.readouterr().out
    compacted_df = spark.read.parquet(table.path)
    assert collect_sorted(compacted_df) == rows and len(compacted_df.inputFiles()) == 3
