"""Tests for merging loads into stored history tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    DAYS,
    query_duckdb,
    assert_same_rows,
    failing,
    make_source_df,
    collect_sorted,
    settings,
    work_done,
)
from tillhouse.bronze.copies import Bronze
from tillhouse.history import store
from tillhouse.history.audit import audit_versions
from tillhouse.history.change_feed import read_feed, write_changes, write_merged_changes
from tillhouse.history.snapshots import catch_up, snapshot_tables
from tillhouse.history.store import (
    History,
    LateLoadError,
    MassDeletionError,
    MergeOptions,
)
from tillhouse.history.upsert import LatestRows
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.buckets import WORK_DATABASE
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.scratch import materialize
from tillhouse.tables import (
    CUSTOMER,
    ORDERS,
    PRODUCT,
    SALES,
    STORE,
    MissingColumnsError,
    SourceTable,
)

PEOPLE = SourceTable(
    "people",
    {"id": "bigint", "city": "string", "age": "int"},
    key=("id",),
    tracked=("city",),
)
FIRST, SECOND, THIRD = DAYS[:3]


@pytest.fixture
def people(spark):
    return lambda *rows: create_small_df(spark, rows, PEOPLE.ddl)


def test_history_tracks_inserts_updates_deletes_and_reinserts(lake, people):
    history = History(lake, PEOPLE)
    history.apply(
        people((1, "A", 30), (2, None, 40), (3, "C", 50), (4, "D", 60)), FIRST
    )
    history.apply(
        people((1, "A", 31), (2, "B", 41), (4, "D", 60), (4, "D", 61), (None, "E", 70)),
        SECOND,
    )
    history.apply(
        people((1, "A", 32), (1, "A", 32), (2, "b", 42), (3, "C", 50), (4, "D", 61)),
        THIRD,
    )

    assert_same_rows(
        history.versions().collect(),
        [
            (1, "A", 30, FIRST, None, None),
            (2, None, 40, FIRST, SECOND, "changed"),
            (2, "B", 41, SECOND, THIRD, "changed"),
            (2, "b", 42, THIRD, None, None),
            (3, "C", 50, FIRST, SECOND, "deleted"),
            (3, "C", 50, THIRD, None, None),
            (4, "D", 60, FIRST, SECOND, "deleted"),
            (4, "D", 61, THIRD, None, None),
        ],
    )
    assert collect_sorted(history.quarantine()) == [
        (None, "E", 70, SECOND),
        (4, "D", 60, SECOND),
        (4, "D", 61, SECOND),
    ]
    assert collect_sorted(history.as_of(SECOND).select("id", "city")) == [
        (1, "A"),
        (2, "B"),
    ]
    assert history.as_of(date(2000, 1, 1)).isEmpty()
    assert history.read().select("version_id").distinct().count() == 8
    assert collect_sorted(lake.spark.table(history.register())) == collect_sorted(
        history.read()
    )


def test_apply_skips_merged_dates_and_rejects_late_loads(lake, people):
    history = History(lake, PEOPLE)
    assert history.apply(people((1, "A", 30)), SECOND)
    assert not history.apply(people((1, "B", 30)), SECOND)
    with pytest.raises(LateLoadError):
        history.apply(people((1, "B", 30)), FIRST)
    assert collect_sorted(history.versions().select("city")) == [("A",)]


def test_interrupted_merge_is_not_visible_and_can_be_retried(lake, people):
    History(lake, PEOPLE).apply(people((1, "A", 30)), FIRST)
    before = collect_sorted(History(lake, PEOPLE).read())
    with pytest.raises(PySparkException):
        History(lake, PEOPLE).apply(failing(people((1, "B", 30))), SECOND)
    History(lake, PEOPLE).stage(
        people((1, "B", 30)).selectExpr("*", f"date'{SECOND}' as load_date"), [SECOND]
    )
    assert collect_sorted(History(lake, PEOPLE).read()) == before

    assert History(lake, PEOPLE).apply(people((1, "B", 30)), SECOND)
    assert collect_sorted(
        History(lake, PEOPLE).versions().select("city", "valid_to")
    ) == [("A", SECOND), ("B", None)]


def test_closed_versions_are_not_rewritten_or_scanned_for_current_state(lake, people):
    history = History(lake, PEOPLE)
    history.apply(people((1, "A", 30)), FIRST)
    history.apply(people((1, "B", 30)), SECOND)
    closed_files = set(history.versions().inputFiles()) - set(
        history.open_versions().inputFiles()
    )
    history.apply(people((1, "C", 30)), THIRD)
    assert closed_files and closed_files < set(history.versions().inputFiles())


def test_empty_load_closes_all_open_versions(lake, people):
    history = History(lake, PEOPLE)
    for day, load_df in zip(
        DAYS, [people((1, "A", 30)), people(), people((1, "A", 30))]
    ):
        history.apply(load_df, day)
    assert collect_sorted(history.versions().select("valid_from", "valid_to")) == [
        (FIRST, SECOND),
        (THIRD, None),
    ]


def test_deletion_threshold_rejects_truncated_load(lake, people):
    history = History(lake, PEOPLE, MergeOptions(max_deleted_share=0.25))
    all_rows = [(key, "A", 30) for key in range(4)]
    history.apply(people(*all_rows), FIRST)
    with pytest.raises(MassDeletionError, match="2 of 4"):
        history.apply(people(*all_rows[:2]), SECOND)
    assert history.load_dates() == [FIRST]
    assert history.apply(people(*all_rows[:3]), SECOND)


def test_apply_ignores_extra_columns_and_raises_on_missing_columns(lake, people):
    history = History(lake, PEOPLE)
    history.apply(people((1, "A", 30)).selectExpr("'x' as extra", "*"), FIRST)
    assert "extra" not in history.read().columns
    with pytest.raises(MissingColumnsError, match="age"):
        history.apply(people((1, "A", 30)).drop("age"), SECOND)


def test_new_tracked_column_evolves_schema_and_adds_version_per_key(spark, lake):
    history = History(lake, ORDERS, MergeOptions(follow_source=True))
    load_df = make_source_df(
        spark, ORDERS, [{"order_key": 1}, {"order_key": 2, "currency_code": "EUR"}]
    )
    for day, df in zip(DAYS, [load_df.drop("currency_code"), load_df, load_df]):
        history.apply(df, day)
    snapshot_df = spark.table(history.register()).select(
        "order_key", "currency_code", "valid_from"
    )
    assert collect_sorted(snapshot_df) == [
        (1, None, FIRST),
        (1, None, SECOND),
        (2, None, FIRST),
        (2, "EUR", SECOND),
    ]
    with pytest.raises(MissingColumnsError, match="currency_code"):
        history.apply(load_df.drop("currency_code"), DAYS[3])


def test_merging_loads_in_batches_produces_same_history(spark, lake, messy_dir):
    source = Extracts(spark, messy_dir)
    history = History(lake, CUSTOMER)
    history.catch_up(source.raw("customer"), DAYS[:2])
    history.catch_up(source.raw("customer"), DAYS)
    assert_same_rows(
        history.versions().drop("end_reason").collect(),
        query_duckdb(messy_dir, "from versions_customer"),
    )


def test_bucketing_preserves_results_when_bucket_count_changes(
    spark, lake, messy_dir, monkeypatch
):
    monkeypatch.setattr(store, "MIN_BUCKET_BYTES", 0)
    source = Extracts(spark, messy_dir)
    history = History(lake, SALES)
    for day, num_partitions in zip(
        source.load_dates("sales"), [4, 4, 7, 2], strict=True
    ):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            history.apply(source.load("sales", day), day)
        assert history.stored.latest().notes["buckets"] == num_partitions
    assert_same_rows(
        spark.table(history.register()).collect(),
        query_duckdb(messy_dir, "from snapshot_sales"),
    )
    assert not spark.catalog.listTables(lake.prefix + WORK_DATABASE)


def test_large_merge_does_not_shuffle_values_of_unchanged_rows(spark, lake):
    history = History(lake, PEOPLE)
    row_count = 30_000
    city_bytes = 128
    for day, city in [(FIRST, "id"), (SECOND, "if(id % 100 = 1, -id, id)")]:
        load_df = materialize(
            spark.range(row_count).selectExpr(
                "id", f"sha2(string({city}), 512) as city", "30 as age"
            )
        )
        with work_done(spark) as metrics:
            history.apply(load_df, day)
        assert metrics["shuffled_bytes"] < row_count * city_bytes / 2
    assert collect_sorted(
        history.open_versions().select(load_df.columns)
    ) == collect_sorted(load_df)
    interval_counts = history.versions().groupBy("valid_from", "valid_to").count()
    assert collect_sorted(interval_counts) == [
        (FIRST, None, 29_700),
        (FIRST, SECOND, 300),
        (SECOND, None, 300),
    ]


def test_changed_key_merge_matches_full_merge(spark, lake, monkeypatch):
    columns = {"id": "bigint", "home": "string", "work": "string", "age": "int"}
    unchanged = [(key, "A", None, 30) for key in range(100, 200)]
    initial = [(key, "A", None, 30) for key in [*range(1, 9), 1, None]] + [
        (8, "B", None, 30)
    ]
    changed = [
        (1, None, "A", 30),
        (2, "A", None, 31),
        (3, "a", None, 30),
        (8, "A", None, 30),
        (None, "C", None, 1),
    ]
    duplicates = [(key, "A", None, 30) for key in (4, 4, 4, 9, 9)]
    conflicting = [
        (5, "A", None, 30),
        (5, "A", None, 31),
        (6, "A", None, 30),
        *[(6, "B", None, 30)] * 2,
    ]
    loads = [
        (FIRST, initial),
        (SECOND, changed + duplicates + conflicting),
        (SECOND, changed),
        (THIRD, changed[:4]),
    ]

    def merge_loads(table_name: str) -> list[list[tuple]]:
        history = History(
            lake,
            SourceTable(table_name, columns, key=("id",), tracked=("home", "work")),
        )
        for i, (day, rows) in enumerate(loads):
            history.apply(
                create_small_df(spark, unchanged + rows, history.table.ddl),
                day,
                f"copy {i}",
            )
        return [
            collect_sorted(df)
            for df in (
                history.versions(),
                history.quarantine(),
                spark.table(history.register()),
            )
        ]

    expected = merge_loads("whole")
    monkeypatch.setattr(store, "MIN_SIFTED_BYTES", 0)
    assert merge_loads("sifted") == expected


def test_large_merge_avoids_extra_scans_for_counts_and_quarantine(
    spark, lake, people, monkeypatch
):
    monkeypatch.setattr(store, "MIN_SIFTED_BYTES", 0)
    history, row_count = History(lake, PEOPLE), 10_000
    rejected = [
        (None, None, None),
        (None, None, None),
        (-1, "A", 1),
        (-1, "A", 1),
        (-1, None, 1),
    ]
    load_df = materialize(
        people(*rejected)
        .union(spark.range(row_count).selectExpr("id", "'A'", "30"))
        .coalesce(1)
    )
    for day, max_scans in [(FIRST, 3), (SECOND, 5)]:
        with work_done(spark) as metrics:
            history.apply(load_df, day)
        assert metrics["read"] < (max_scans + 0.5) * row_count
    assert history.versions().count() == row_count
    assert_same_rows(
        history.quarantine().collect(),
        [(*row, day) for row in rejected for day in (FIRST, SECOND)],
    )


def test_changed_key_merge_handles_empty_loads_and_partially_null_keys(
    spark, lake, monkeypatch
):
    columns = {"id": "bigint", "line": "int", "city": "string"}
    unchanged = [(key, 1, None) for key in range(50)]
    null_key_rows = [
        (1, None, "A"),
        (None, 1, "A"),
        (None, 1, "B"),
        *[(None, None, None)] * 3,
    ]
    loads = [
        [],
        unchanged + null_key_rows,
        unchanged,
        unchanged + null_key_rows + unchanged[:1] * 200,
        [],
    ]

    def merge_loads(table_name: str) -> list[list[tuple]]:
        history = History(lake, SourceTable(table_name, columns, key=("id", "line")))
        for day, rows in zip(DAYS, loads, strict=True):
            history.apply(create_small_df(spark, rows, history.table.ddl), day)
        return [
            collect_sorted(history.versions()),
            collect_sorted(history.quarantine()),
        ]

    expected = merge_loads("whole")
    monkeypatch.setattr(store, "MIN_SIFTED_BYTES", 0)
    assert merge_loads("sifted") == expected


@pytest.mark.parametrize("late_day", DAYS, ids=str)
def test_late_load_backfill_matches_in_order_merge(spark, lake, messy_dir, late_day):
    source = Extracts(spark, messy_dir)
    history = History(lake, CUSTOMER)
    history.catch_up(source.raw("customer"), set(DAYS) - {late_day})
    assert history.backfill(source.raw("customer"), late_day)
    assert not history.backfill(source.raw("customer"), late_day)

    assert_same_rows(
        history.versions().collect(), source.versions("customer").collect()
    )
    rejected_query = (
        "from raw_customer anti join accepted_customer using (customer_key, load_date)"
    )
    assert_same_rows(
        history.quarantine().collect(), query_duckdb(messy_dir, rejected_query)
    )


def test_failing_table_does_not_block_other_tables(spark, lake):
    bronze = Bronze(lake)
    bronze.write(
        "product",
        FIRST,
        make_source_df(spark, PRODUCT, [{"product_key": 1}]).drop("brand"),
    )
    bronze.write("store", FIRST, make_source_df(spark, STORE, [{"store_key": 1}]))
    with pytest.raises(MissingColumnsError):
        snapshot_tables(bronze, lake, FIRST)
    assert (History(lake, PRODUCT).load_dates(), History(lake, STORE).load_dates()) == (
        [],
        [FIRST],
    )


def test_audit_counts_overlapping_and_inverted_versions(spark):
    valid_rows = [(1, FIRST, SECOND), (1, THIRD, None), (2, FIRST, SECOND)]
    invalid_rows = [
        (3, FIRST, THIRD),
        (3, SECOND, None),
        (4, SECOND, SECOND),
        (5, FIRST, None),
        (5, SECOND, None),
    ]
    versions = create_small_df(
        spark, valid_rows + invalid_rows, "id int, valid_from date, valid_to date"
    )
    assert audit_versions(versions, ["id"]).first().asDict() == {
        "key_count": 5,
        "total_versions": 8,
        "open_versions": 4,
        "deleted_keys": 2,
        "gap_count": 1,
        "gap_days": (THIRD - SECOND).days,
        "max_versions": 2,
        "broken_versions": len(invalid_rows),
    }


def test_upsert_counts_changes_across_gaps_and_skips_merged_dates(lake, people):
    latest = LatestRows(lake, PEOPLE)
    for day, load_df in zip(
        DAYS,
        [
            people((1, "A", 30), (2, "B", 40)),
            people((2, "B", 40)),
            people((1, None, 30)),
        ],
    ):
        latest.merge(load_df, day)
    latest.merge(people((1, "Z", 99)), THIRD)
    assert collect_sorted(latest.read()) == [
        (1, None, 30, FIRST, THIRD, False, 1),
        (2, "B", 40, FIRST, SECOND, True, 0),
    ]


def test_rerunning_load_overwrites_its_change_feed_partition(spark, lake):
    initial, updated, rerun = (
        make_source_df(
            spark, SALES, [{"order_key": 1, "line_number": 1, "quantity": n}]
        )
        for n in (1, 2, 5)
    )
    feed = lake.root / "feed"
    write_changes(feed, None, initial, FIRST)
    write_changes(feed, initial, updated, SECOND)
    write_changes(feed, initial, rerun, SECOND)
    changes = read_feed(feed).select(
        "load_date", "change_type", "changed_columns", "quantity_delta"
    )
    assert collect_sorted(changes) == [
        (FIRST, "insert", None, 1),
        (SECOND, "update", "quantity", 4),
    ]


def test_change_feed_from_history_matches_feed_from_full_loads(spark, lake, messy_dir):
    (history,) = catch_up(Extracts(spark, messy_dir), lake, ["sales"])
    for day in history.load_dates():
        write_merged_changes(lake.root / "feed", history, day)
    assert_same_rows(
        read_feed(lake.root / "feed").collect(),
        query_duckdb(messy_dir, "from sales_change_feed"),
    )
