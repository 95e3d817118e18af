"""Test physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from tests.support import data_dir, settings
from tillhouse.delivery.waiting import delivery_open_backlog, delivery_working_days
from tillhouse.history.point_in_time import (
    sales_customer_at_order_time,
    sales_price_at_order_time,
)
from tillhouse.history.snapshots import catch_up
from tillhouse.marts.definitions import delivery_logistics
from tillhouse.operators.versions import merge_versions, build_versions
from tillhouse.quality.consistency import (
    exchange_rate_audit,
    sales_order_reconciliation,
)
from tillhouse.quality.report import run_quality_checks
from tillhouse.sales.revenue import sales_performance_in_usd
from tillhouse.session import shuffle_partitions
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.buckets import BucketedStore
from tillhouse.storage.versioned import schema_ddl
from tillhouse.tables import SALES


@pytest.fixture
def source(spark) -> Extracts:
    return Extracts(spark, data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_current_rows_scan_one_load_and_shuffle_once_after_partial_aggregation(
    source, plan_of
):
    plan = plan_of(source.current("sales"))
    assert f"EqualTo(load_date,{source.latest_load('sales')})" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_" in plan


def test_merge_shuffles_only_incoming_rows_when_open_versions_are_bucketed(
    spark, source, lake, plan_of
):
    load_date = source.latest_load("sales")
    bucketed_store = BucketedStore(lake, SALES.key, shuffle_partitions(spark))
    open_versions_df = source.versions("sales").filter("valid_to is null")
    bucketed_store.write(lake.root / "open", open_versions_df)
    incoming_df = build_versions(source.load("sales", load_date), SALES, [load_date])
    merged_df = merge_versions(
        bucketed_store.read(lake.root / "open", schema_ddl(open_versions_df)),
        incoming_df,
        SALES,
        load_date,
    )
    assert len(re.findall(r"\) Exchange", plan_of(merged_df))) == 1


def test_quality_checks_prune_columns_and_scan_once(source, plan_of):
    assert re.findall(
        r"ReadSchema: (.*)", plan_of(run_quality_checks({"sales": source.raw("sales")}))
    ) == ["struct<order_key:bigint,line_number:int,quantity:int,load_date:date>"]


def test_mart_prunes_unused_columns(source, lake, plan_of):
    histories = catch_up(source, lake, ["sales", "store", "date"])
    plan = plan_of(
        delivery_logistics(*(history.open_versions() for history in histories))
    )
    assert (
        "ReadSchema: struct<order_key:bigint,order_date:date,delivery_date:date,store_key:bigint>"
        in plan
    )
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        delivery_open_backlog,
        delivery_working_days,
        exchange_rate_audit,
        sales_customer_at_order_time,
        sales_order_reconciliation,
        sales_performance_in_usd,
        sales_price_at_order_time,
    ],
)
def test_range_joins_plan_as_equi_joins_without_auto_broadcast(spark, plan_of, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", plan_of(job(spark, data_dir("sf0.001")))
        )
