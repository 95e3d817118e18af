"""End-to-end CLI tests covering typical operator workflows."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import DAYS, write_rows
from tillhouse.cli import main
from tillhouse.history.change_feed import read_feed
from tillhouse.history.store import History, MassDeletionError
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import CUSTOMER, SALES

FIRST, SECOND = DAYS[:2]


def test_two_day_workflow_end_to_end(spark, lake, run, tidy_dir, tmp_path):
    assert "mart_sales_performance" in run(
        "run", "--source", tidy_dir, "--run-date", FIRST
    )
    run("reconcile")

    assert "copied" in run("ingest", "--source", tidy_dir, "--run-date", SECOND)
    run("reconcile", status=1)
    run("test", "--run-date", SECOND)
    with pytest.raises(MassDeletionError):
        run(
            "snapshot",
            "--run-date",
            SECOND,
            "--tables",
            "sales",
            "--max-deleted-share",
            0.5,
        )
    run("snapshot", "--run-date", SECOND)
    run("marts", "--marts", "mart_sales_performance")
    assert "20.0000" in run("preview", "--marts", "mart_sales_performance")
    run("audit", "--tables", "sales")
    assert run("log", "--tables", "sales").splitlines()[-1].split() == [
        "sales",
        str(SECOND),
        *"1001012",
    ]
    assert "/gold/mart_sales_performance/" in run("leftovers")

    def run_and_read_table(*args):
        return spark.table(run(*args).strip())

    assert (
        run_and_read_table("refresh", "--run-date", SECOND).first().total_revenue == 20
    )
    assert run_and_read_table("export").select("order_month", "revenue").first() == (
        date(2024, 3, 1),
        20,
    )
    assert (
        run_and_read_table("upsert", "--table", "sales", "--run-date", SECOND)
        .first()
        .quantity
        == 2
    )

    run("change-feed", "--run-date", SECOND)
    run("as-of", "--table", "sales", "--run-date", FIRST, "--output", tmp_path / "then")
    assert (
        main(
            [
                "report",
                "customer_spend_rank",
                "--input",
                lake.root.path,
                "--output",
                str(tmp_path / "ranks"),
            ]
        )
        == 0
    )
    assert (
        read_feed(lake.root / "feeds" / "sales")
        .groupBy()
        .sum("revenue_delta")
        .first()[0]
        == 10
    )
    assert spark.read.parquet(str(tmp_path / "then")).first().quantity == 1
    assert spark.read.parquet(str(tmp_path / "ranks")).first().total_spend == 20


def test_failed_rules_print_full_report_and_exit_nonzero(lake, run, messy_dir):
    log = run("build", "--source", messy_dir, "--run-date", FIRST, status=1)
    assert log.count("snapshot_") == 8 and "not_null" in log
    report = run("test", "--run-date", FIRST, "--store-failures", status=1)
    assert "True" in report and "False" in report
    assert not VersionedTable(lake.root / "quality" / "failing_rows").read().isEmpty()
    assert "repeat" in run("guard", "--run-date", FIRST)
    assert "failed_values" in run(
        "convert",
        "--run-date",
        FIRST,
        "--name",
        "sales",
        "--target-schema",
        "quantity byte",
    )


def test_backfills_missed_day_from_bronze(spark, lake, run, tidy_dir):
    run("ingest", "--source", tidy_dir, "--run-date", SECOND)
    run("snapshot", "--run-date", SECOND, "--tables", "sales")
    run("ingest", "--source", tidy_dir, "--run-date", FIRST)
    run("backfill", "--run-date", FIRST, "--table", "sales")
    assert spark.table(lake.table_name("snapshots", "sales_snapshot")).count() == 2
    assert (
        spark.table(run("register", "--name", "sales", "--run-date", SECOND).strip())
        .first()
        .quantity
        == 2
    )


def test_audit_fails_on_overlapping_versions(spark, lake, run, tidy_dir):
    history = History(lake, SALES)
    history.catch_up(spark.read.parquet(f"{tidy_dir}/raw_sales.parquet"), [FIRST])
    table_version = history.stored.latest()
    history.stored.put(
        f"closed {SECOND}", history.versions(), table_version, **table_version.notes
    )
    run("audit", "--tables", "sales", status=1)


def test_stream_processes_pending_input_files(lake, run, tmp_path):
    write_rows(
        Path(tmp_path, "inbox", "customer", "first.parquet"),
        CUSTOMER,
        [{"customer_key": 1}],
    )
    run("stream", "customer_history", "--inbox", tmp_path / "inbox", "--finish")
    assert History(lake, CUSTOMER).open_versions().count() == 1
