"""Test how the CLI handles same-day corrections and rejected loads."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import DAYS, make_source_df, collect_sorted, write_extracts
from tillhouse.bronze.copies import Bronze
from tillhouse.history.store import History, MassDeletionError, ModifiedLoadError
from tillhouse.inputs import open_tables
from tillhouse.marts.publish import SALES_MART, read_mart
from tillhouse.quality.report import source_quality_report
from tillhouse.sales.revenue import store_revenue_growth
from tillhouse.tables import SALES, STORE

FIRST, SECOND = DAYS[:2]
MARCH = date(2024, 3, 1)


@pytest.fixture
def extract(tmp_path_factory):
    """Provide a helper that writes one day's extracts with a single sale and returns their CLI arguments."""

    def write(load_date: date, **overrides) -> tuple:
        defaults = dict.fromkeys(
            [
                "order_key",
                "line_number",
                "store_key",
                "product_key",
                "date_key",
                "quantity",
            ],
            1,
        )
        rows = [
            {
                **defaults,
                "order_date": MARCH,
                "calendar_date": MARCH,
                "load_date": load_date,
                **overrides,
            }
        ]
        tables = dict.fromkeys(["sales", "store", "product", "date"], rows)
        return (
            "--source",
            write_extracts(tmp_path_factory.mktemp("source"), **tables),
            "--run-date",
            load_date,
        )

    return write


def reported_revenue(lake):
    return store_revenue_growth(lake.spark, lake.root.path).first().revenue


def test_corrected_load_updates_all_layers_and_rerun_is_idempotent(
    spark, lake, run, extract
):
    run("run", *extract(FIRST, net_price=10))
    run("refresh", "--run-date", FIRST)
    run("run", *extract(FIRST, net_price=99))

    history_df = spark.table(lake.table_name("snapshots", "sales_snapshot"))
    assert collect_sorted(history_df.select("net_price", "valid_from", "valid_to")) == [
        (10, FIRST, FIRST),
        (99, FIRST, None),
    ]
    assert history_df.select("version_id").distinct().count() == 2
    assert spark.table(lake.table_name("dbo", "sales")).first().net_price == 99
    assert (
        read_mart(lake, SALES_MART).first().total_revenue
        == reported_revenue(lake)
        == 99
    )
    assert (
        spark.table(run("refresh", "--run-date", FIRST).strip()).first().total_revenue
        == 99
    )
    run("audit", "--tables", "sales")

    files_before = set(Path(lake.root.path).rglob("*"))
    run("build", *extract(FIRST, net_price=99))
    assert set(Path(lake.root.path).rglob("*")) == files_before


def test_rejected_load_appears_only_in_quality_reports_until_corrected(
    spark, lake, run, extract
):
    run("build", *extract(FIRST, net_price=10))
    run("build", *extract(SECOND, net_price=99, quantity=None), status=1)
    assert (
        spark.table(run("export").strip()).first().revenue
        == reported_revenue(lake)
        == 10
    )
    failed_df = source_quality_report(spark, lake.root.path).filter("not passed")
    assert collect_sorted(failed_df.select("load_date", "column_name")) == [
        (SECOND, "quantity")
    ]
    with pytest.raises(SystemExit, match="no accepted load"):
        run("upsert", "--table", "sales", "--run-date", SECOND)

    run("ingest", *extract(SECOND, net_price=20))
    assert reported_revenue(lake) == 20


def test_load_exceeding_deletion_threshold_is_skipped_until_merged(spark, lake, run):
    for load_date, keys in [(FIRST, [1, 2, 3]), (SECOND, [1])]:
        Bronze(lake).write(
            "store",
            load_date,
            make_source_df(spark, STORE, [{"store_key": key} for key in keys]),
        )
    run("snapshot", "--tables", "store", "--run-date", FIRST)
    with pytest.raises(MassDeletionError):
        run(
            "snapshot",
            "--tables",
            "store",
            "--run-date",
            SECOND,
            "--max-deleted-share",
            0.5,
        )
    assert open_tables(spark, lake.root.path).current("store").count() == 3
    run("snapshot", "--tables", "store", "--run-date", SECOND)
    assert open_tables(spark, lake.root.path).latest("store").count() == 1


def test_same_day_correction_replaces_quarantine_and_backdated_correction_raises(
    spark, lake
):
    def make_load(*lines: tuple):
        return make_source_df(
            spark,
            SALES,
            [
                {"order_key": key, "line_number": 1, "quantity": quantity}
                for key, quantity in lines
            ],
        )

    history = History(lake, SALES)
    history.apply(make_load((1, 1), (2, 1), (None, 7)), FIRST, "a")
    history.apply(make_load((1, 2), (2, 1), (3, 1), (3, 2)), SECOND, "b")
    assert history.apply(make_load((1, 3), (3, 1), (None, 8)), SECOND, "c")
    assert not history.apply(make_load(), SECOND, "c")

    columns = ["order_key", "quantity", "valid_from", "valid_to"]
    expected = [
        (1, 1, FIRST, SECOND),
        (1, 3, SECOND, None),
        (2, 1, FIRST, SECOND),
        (3, 1, SECOND, None),
    ]
    assert collect_sorted(history.versions().select(columns)) == expected
    assert collect_sorted(history.superseded().select(columns)) == [
        (1, 2, SECOND, SECOND)
    ]
    assert collect_sorted(history.quarantine().select("quantity", "load_date")) == [
        (7, FIRST),
        (8, SECOND),
    ]
    with pytest.raises(ModifiedLoadError):
        history.apply(make_load((1, 5)), FIRST, "d")
