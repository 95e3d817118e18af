"""Check that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.messy import generate_messy_tables
from tests.support import (
    DAYS,
    query_duckdb,
    assert_same_rows,
    make_source_df,
    collect_sorted,
    work_done,
    write_rows,
)
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake
from tillhouse.streaming.customer_history import CustomerHistoryStream
from tillhouse.streaming.delivery_alerts import LateDeliveryAlerts
from tillhouse.streaming.job import PARTS_PER_COMPACTION, StreamJob
from tillhouse.streaming.landing import ClosedLoadError, OrderRowLanding
from tillhouse.streaming.order_lines import OrderLineJoin
from tillhouse.streaming.quality_monitor import CustomerQualityMonitor
from tillhouse.streaming.sales_dedup import SalesDedup
from tillhouse.streaming.store_revenue import DailyStoreRevenue
from tillhouse.tables import CUSTOMER, SALES, TABLES

ROWS = generate_messy_tables(seed=1)


def cut(rows: list[dict], *percents: int) -> list[list[dict]]:
    boundaries = [len(rows) * percent // 100 for percent in (0, *percents, 100)]
    return [rows[start:end] for start, end in zip(boundaries, boundaries[1:])]


def rows_in_load_order(table: str) -> list[dict]:
    return sorted(ROWS[table], key=itemgetter("load_date"))


def stream(
    job_cls: type[StreamJob], lake: Lake, **batches_by_table: Sequence[list[dict]]
) -> StreamJob:
    """Restart the job for each batch. The second is written, fails before Spark commits it, and is replayed."""

    class InterruptedJob(job_cls):
        def store_batch(self, batch, batch_id):
            super().store_batch(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    input_dir = lake.root / "inbox"
    for batch_index, batches in enumerate(zip(*batches_by_table.values(), strict=True)):
        for table, rows in zip(batches_by_table, batches):
            write_rows(
                Path(input_dir.path, table, f"{batch_index}.parquet"),
                TABLES[table],
                rows,
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                InterruptedJob(lake).run(input_dir)
        job_cls(lake).run(input_dir)
    job_cls(lake).finish()
    return job_cls(lake)


def test_landing_preserves_all_rows_including_duplicates(lake, messy_dir):
    job = stream(OrderRowLanding, lake, order_rows=cut(ROWS["order_rows"], 30, 70))
    assert job.landing.load_dates() == DAYS
    assert_same_rows(
        job.landing.read().collect(), query_duckdb(messy_dir, "from raw_order_rows")
    )
    assert_same_rows(
        job.read().collect(), query_duckdb(messy_dir, "from landed_totals")
    )


def test_streaming_history_matches_batch_history(lake, messy_dir):
    job = stream(
        CustomerHistoryStream,
        lake,
        customer=cut(rows_in_load_order("customer"), 10, 70),
    )
    assert_same_rows(
        job.history.versions().drop("end_reason").collect(),
        query_duckdb(messy_dir, "from versions_customer"),
    )


def test_customer_versions_stay_open_until_load_is_complete(spark, lake):
    job = CustomerHistoryStream(lake)
    rows = [
        {"customer_key": key, "load_date": day}
        for key, day in [(1, DAYS[0]), (2, DAYS[0]), (1, DAYS[1])]
    ]
    job.store_batch(make_source_df(spark, CUSTOMER, rows, dated=True), 0)
    assert collect_sorted(job.read().select("customer_key", "valid_to")) == [
        (1, None),
        (2, None),
    ]
    job.finish()
    assert collect_sorted(job.read().select("customer_key", "valid_to")) == [
        (1, None),
        (2, DAYS[1]),
    ]


def test_late_rows_for_merged_load_raise(spark, lake):
    job = CustomerHistoryStream(lake)
    job.store_batch(
        make_source_df(
            spark, CUSTOMER, [{"customer_key": 1, "load_date": DAYS[0]}], dated=True
        ),
        0,
    )
    job.finish()
    with pytest.raises(ClosedLoadError):
        job.store_batch(
            make_source_df(
                spark, CUSTOMER, [{"customer_key": 2, "load_date": DAYS[0]}], dated=True
            ),
            1,
        )
    assert job.landing.read().count() == 1


@pytest.mark.parametrize(
    "kind, result_rows", [(DailyStoreRevenue, 1), (SalesDedup, 50_020)]
)
def test_sparse_update_cost_is_proportional_to_batch_size(
    spark, lake, kind, result_rows
):
    def make_batch(step: int, quantity: int):
        line_df = make_source_df(
            spark,
            SALES,
            [{"line_number": 1, "quantity": quantity, "load_date": DAYS[quantity]}],
            dated=True,
        )
        return job.transform(
            line_df.withColumn(
                "order_key", expr(f"explode(sequence(0L, 49999L, {step}))")
            )
        )

    job = kind(lake)
    job.store_batch(make_batch(step=1, quantity=1), 0)
    with work_done(spark) as metrics:
        job.store_batch(make_batch(step=2500, quantity=2), 1)
    assert 20 <= metrics["shuffled"] < 150 and 20 <= metrics["written"] < 100
    assert job.read().count() == result_rows


def test_compaction_merges_batches_and_drops_stale_states(spark, lake):
    job = DailyStoreRevenue(lake)
    for batch_id in range(PARTS_PER_COMPACTION):
        line = {
            "order_key": batch_id % 2,
            "line_number": 1,
            "quantity": batch_id,
            "net_price": 1,
        }
        job.store_batch(
            job.transform(
                make_source_df(
                    spark, SALES, [line | {"load_date": DAYS[batch_id // 2]}], True
                )
            ),
            batch_id,
        )
    assert len(job.lines.latest().parts) == 1 and job.lines.read().count() == 2
    assert job.read().first()[3:] == (2, 2, 6 + 7)


def test_quality_monitor_counts_duplicates_across_batches(lake, messy_dir):
    job = stream(CustomerQualityMonitor, lake, customer=cut(ROWS["customer"], 30, 70))
    assert_same_rows(
        job.read().collect(), query_duckdb(messy_dir, "from customer_rule_failures")
    )


def test_sales_dedup_emits_each_line_state_once(lake, messy_dir):
    job = stream(SalesDedup, lake, sales=[*cut(ROWS["sales"], 40), ROWS["sales"]])
    assert_same_rows(
        job.read().collect(), query_duckdb(messy_dir, "from distinct_sales_states")
    )
    null_key_rows = query_duckdb(
        messy_dir, "from raw_sales where order_key is null or line_number is null"
    )
    assert_same_rows(job.quarantine.read().collect(), null_key_rows * 2)


def test_daily_revenue_uses_latest_state_of_each_line(lake, messy_dir):
    job = stream(DailyStoreRevenue, lake, sales=cut(ROWS["sales"], 30, 70))
    assert_same_rows(
        job.read().collect(), query_duckdb(messy_dir, "from daily_store_revenue")
    )


@pytest.mark.parametrize(
    "header_cuts, line_cuts", [((70, 90), (10, 30)), ((0, 30), (50, 100))]
)
def test_lines_join_headers_regardless_of_arrival_order(
    lake, messy_dir, header_cuts, line_cuts
):
    headers = cut(rows_in_load_order("orders"), *header_cuts)
    lines = cut(rows_in_load_order("order_rows"), *line_cuts)
    job = stream(OrderLineJoin, lake, orders=headers, order_rows=lines)
    assert_same_rows(
        job.read().collect(), query_duckdb(messy_dir, "from joined_order_lines")
    )


def test_late_delivery_alert_is_emitted_once_per_order(lake, messy_dir):
    batches = [
        [row for row in ROWS["orders"] if row["load_date"] in days]
        for days in (DAYS[:1], DAYS[1:4], DAYS[4:])
    ]
    job = stream(LateDeliveryAlerts, lake, orders=batches)
    alerts_df = lake.spark.table(lake.table_name("streams", job.name))
    assert_same_rows(
        alerts_df.collect(), query_duckdb(messy_dir, "from late_order_alerts")
    )


@pytest.mark.parametrize(
    "kind, result",
    [
        (DailyStoreRevenue, "daily_store_revenue"),
        (OrderLineJoin, "joined_order_lines"),
        (OrderRowLanding, "landed_totals"),
        (SalesDedup, "distinct_sales_states"),
    ],
)
def test_partially_committed_batch_can_be_retried(
    spark, lake, messy_dir, monkeypatch, kind, result
):
    job = kind(lake)
    original_move_to = Folder.move_to
    completed_moves = []
    first_batch, second_batch = (
        job.transform(
            *(
                make_source_df(
                    spark, table, cut(ROWS[table.name], 50)[half], dated=True
                )
                for table in job.inputs
            )
        )
        for half in (0, 1)
    )

    def fail_after_first_move(folder: Folder, target: Folder) -> None:
        if completed_moves:
            raise InterruptedError
        completed_moves.append(original_move_to(folder, target))

    job.store_batch(first_batch, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", fail_after_first_move)
        job.store_batch(second_batch, 1)
    job.store_batch(second_batch, 1)
    assert_same_rows(job.read().collect(), query_duckdb(messy_dir, f"from {result}"))
