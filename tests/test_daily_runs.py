"""End-to-end tests for daily runs across all layers and for analyses on the resulting lake."""

from __future__ import annotations

from datetime import date, datetime
from hashlib import sha1

import pytest

from tests.support import DAYS, query_duckdb, assert_same_rows, write_extracts
from tillhouse.bronze.copies import Bronze
from tillhouse.history.point_in_time import customer_stale_attributes
from tillhouse.history.snapshots import catch_up
from tillhouse.inputs import open_tables
from tillhouse.marts.publish import CUSTOMER_MART, DELIVERY_MART, MARTS, SALES_MART
from tillhouse.plans import daily_run
from tillhouse.plans.gated_build import build_day, lakehouse_gated_build
from tillhouse.sales.margins import discount_impact
from tillhouse.sales.revenue import revenue_restatements
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import create_small_df

FIRST, SECOND, THIRD = DAYS[:3]


def test_full_run_daily_control_totals_match_reference_sql(spark, messy_dir):
    expected = [
        (day, name, *totals)
        for day in DAYS
        for name, mart in MARTS.items()
        for totals in query_duckdb(
            messy_dir,
            f"select count(*), coalesce(sum({mart.control_column}), 0)::decimal(38, 4) from {name}",
            loads=f"load_date <= '{day}'",
        )
    ]
    assert_same_rows(daily_run.lakehouse_full_run(spark, messy_dir).collect(), expected)


def test_rerun_resumes_interrupted_day_and_is_idempotent(
    spark, lake, tmp_path, tidy_dir, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    def list_lake_files() -> set:
        return set((tmp_path / "lake").rglob("*"))

    source = Extracts(spark, tidy_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_run, "rebuild_mart", raise_interrupted)
        daily_run.run_day(source, lake, FIRST)
    files_after_failure = list_lake_files()

    totals = daily_run.run_day(source, lake, FIRST)
    files_after_rerun = list_lake_files()
    assert [total.row_count for total in totals] == [1, 1, 1]
    assert not any(
        {"bronze", "silver"} & set(file.parts)
        for file in files_after_rerun - files_after_failure
    )
    assert (
        daily_run.run_day(source, lake, FIRST) == totals
        and list_lake_files() == files_after_rerun
    )


def test_gated_build_skips_nodes_downstream_of_failed_or_missing_load(spark, tmp_path):
    day = date(2024, 3, 1)
    sale = {
        "line_number": 1,
        "quantity": 1,
        "store_key": 1,
        "product_key": 1,
        "order_date": day,
        "delivery_date": day,
    }
    genders = {FIRST: "male", SECOND: "Male", THIRD: "male"}
    folder = write_extracts(
        tmp_path,
        sales=[
            {**sale, "order_key": key, "customer_key": 1, "load_date": load_date}
            for key, load_date in enumerate(genders)
        ],
        customer=[
            {
                "customer_key": 1,
                "gender": gender,
                "city": str(load_date),
                "load_date": load_date,
            }
            for load_date, gender in genders.items()
        ],
        product=[{"product_key": 1, "load_date": SECOND}],
        store=[
            {"store_key": 1, "load_date": load_date} for load_date in (*genders, THIRD)
        ],
        date=[
            {"date_key": 1, "calendar_date": day, "load_date": load_date}
            for load_date in genders
        ],
    )
    log = lakehouse_gated_build(spark, folder).orderBy("run_date").collect()

    def get_node_results(node_name: str) -> list[tuple]:
        return [
            (row.outcome, row.row_count) for row in log if row.node_name == node_name
        ]

    assert len(log) == 3 * 11
    assert get_node_results("snapshot_sales") == [
        ("built", 1),
        ("built", 2),
        ("built", 3),
    ]
    assert get_node_results("snapshot_customer") == [
        ("built", 1),
        ("skipped", 1),
        ("built", 2),
    ]
    assert get_node_results("snapshot_orders") == [("skipped", 0)] * 3
    assert get_node_results(CUSTOMER_MART) == [
        ("built", 1),
        ("skipped", 1),
        ("built", 1),
    ]
    assert get_node_results(DELIVERY_MART) == [
        ("built", 1),
        ("built", 1),
        ("skipped", 1),
    ]
    assert get_node_results(SALES_MART) == [
        ("skipped", 0),
        ("built", 1),
        ("skipped", 1),
    ]


def test_source_column_names_are_normalized(spark, lake):
    ddl = "Date timestamp_ntz, FromCurrency string, TOCURRENCY string, Exchange double"
    Bronze(lake).write(
        "currency_exchange",
        FIRST,
        create_small_df(spark, [(datetime(2024, 3, 1), "USD", "EUR", 0.5)], ddl),
    )
    assert not build_day(Bronze(lake), lake, FIRST).failed_rules
    (version,) = spark.table(
        lake.table_name("snapshots", "currency_exchange_snapshot")
    ).collect()
    assert (version.exchange_key, version.exchange_rate) == (
        sha1(b"2024-03-01_USD_EUR").hexdigest(),
        0.5,
    )


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_lake_analyses_match_reference_sql_and_prefer_history_tables(
    spark, lake, messy_dir, layer
):
    source = Extracts(spark, messy_dir)
    tables = ("sales", "product", "customer")
    loads = [(table, day) for table in tables for day in source.load_dates(table)]
    run_in_parallel(
        spark, lambda load: Bronze(lake).write(*load, source.load(*load)), loads
    )
    if layer == "silver":
        catch_up(source, lake, tables)

    assert all(
        f"/{layer}/" in file
        for file in open_tables(spark, lake.root.path).current("sales").inputFiles()
    )
    for job in (discount_impact, customer_stale_attributes, revenue_restatements):
        assert_same_rows(
            job(spark, lake.root.path).collect(),
            query_duckdb(messy_dir, f"from {job.__name__}"),
        )
