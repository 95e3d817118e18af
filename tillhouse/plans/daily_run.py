"""The daily pipeline: ingest into bronze, update the history tables, then rebuild the marts."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.copies import Bronze
from tillhouse.bronze.ingest import ingest
from tillhouse.functions.money import sum_or_zero
from tillhouse.history.snapshots import snapshot_tables
from tillhouse.history.store import MergeOptions
from tillhouse.marts.publish import MARTS, rebuild_mart
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.protocol import Source
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.lake import Lake
from tillhouse.tables import TABLES


class ControlTotal(NamedTuple):
    run_date: date
    mart_name: str
    row_count: int
    control_total: Decimal


def run_day(
    source: Source,
    lake: Lake,
    run_date: date,
    tables: Iterable[str] | None = None,
    options: MergeOptions = MergeOptions(),
    **ingest_options,
) -> list[ControlTotal]:
    """Process one day's loads through all three layers, and return the control totals of the published marts.

    Rerunning the latest day compares the source with that day's bronze copies and propagates any corrected load
    through all layers. The run is idempotent: each step checks storage to see whether it has completed, so the same
    call resumes an interrupted run. An earlier day keeps its bronze copies, since later ones depend on them.
    Rows with invalid keys are quarantined without failing the run. ``ingest_options`` are passed to ``ingest``.
    """
    bronze = Bronze(lake, source.schema)
    has_later_loads = any(load_date > run_date for load_date in bronze.days())
    ingest(
        source,
        lake,
        run_date,
        tables,
        **(ingest_options | {"resume": True} if has_later_loads else ingest_options),
    )
    snapshot_tables(bronze, lake, run_date, options=options)

    def publish_mart(name: str) -> ControlTotal:
        mart = rebuild_mart(lake, name, only_if_stale=True)
        totals = mart.selectExpr(
            "count(*)", sum_or_zero(MARTS[name].control_column)
        ).first()
        return ControlTotal(run_date, name, *totals)

    return run_in_parallel(lake.spark, publish_mart, MARTS)


def lakehouse_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily pipeline for each load date in order, and return each mart's row count and control total per day.

    The control totals are the sums of spend, late lines and revenue, read from the published marts.
    """
    source = Extracts(spark, source_dir)
    lake = Lake.temporary(spark)
    totals = [
        total
        for load_date in source.all_load_dates(TABLES)
        for total in run_day(source, lake, load_date, TABLES)
    ]
    return create_small_df(
        spark,
        totals,
        "run_date date, mart_name string, row_count bigint, control_total decimal(38,4)",
    )
