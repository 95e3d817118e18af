"""Snapshot jobs that merge loads into the SCD Type 2 histories of the eight source tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.copies import Bronze
from tillhouse.functions.sql import named_columns
from tillhouse.history.store import History, MassDeletionError, MergeOptions
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.protocol import LoadReader
from tillhouse.storage.frames import create_small_df, union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.tables import TABLES

log = logging.getLogger(__name__)

DEFAULT_AS_OF = date(2024, 11, 15)


def snapshot(source: LoadReader, history: History, run_date: date) -> bool:
    """Merge the table's load for ``run_date``, if any, and return whether a new load was applied.

    A bronze copy that was replaced after being applied counts as new. A copy that is missing too many keys is
    marked as rejected.
    """
    table_name = history.table.name
    is_bronze = isinstance(source, Bronze)
    if (load := source.load(table_name, run_date)) is None:
        return False
    try:
        applied = history.apply(
            load, run_date, source.copy_id(table_name, run_date) if is_bronze else None
        )
    except MassDeletionError as error:
        if is_bronze:
            source.refuse(table_name, run_date, str(error))
        raise
    log.info(
        "snapshot of %s for %s: %s",
        table_name,
        run_date,
        "applied" if applied else "nothing to do",
    )
    return applied


def snapshot_tables(
    source: LoadReader,
    lake: Lake,
    run_date: date,
    table_names: Iterable[str] = TABLES,
    options: MergeOptions = MergeOptions(),
) -> None:
    """Snapshot each table for ``run_date`` and refresh its view. A failing table doesn't stop the others."""

    def snapshot_table(table_name: str) -> None:
        history = History(lake, TABLES[table_name], options)
        snapshot(source, history, run_date)
        history.register()

    run_in_parallel(lake.spark, snapshot_table, table_names)


def replay_loads(source: Extracts, lake: Lake, table_name: str) -> History:
    """Apply a table's archived loads one at a time, as the daily job would have."""
    history = History(lake, TABLES[table_name])
    for load_date in source.load_dates(table_name):
        snapshot(source, history, load_date)
    return history


def catch_up(source: Extracts, lake: Lake, table_names: Iterable[str]) -> list[History]:
    """Bring histories up to the latest archived load, with a single merge per table."""

    def catch_up_table(table_name: str) -> History:
        history = History(lake, TABLES[table_name])
        history.catch_up(source.raw(table_name), source.load_dates(table_name))
        return history

    return run_in_parallel(lake.spark, catch_up_table, table_names)


def read_load_log(spark: SparkSession, histories: list[History]) -> DataFrame:
    """Derive each applied load's insert, update, delete and quarantine counts from the stored histories."""
    loads = [
        (history.table.name, day, "loaded")
        for history in histories
        for day in history.load_dates()
    ]
    events = [
        create_small_df(spark, loads, "table_name string, load_date date, event string")
    ]
    for history in histories:
        table_name_expr = f"'{history.table.name}' as table_name"
        unpivot_expr = (
            "stack(2, valid_from, 'opened', valid_to, end_reason) as (load_date, event)"
        )
        versions = history.versions().unionByName(history.superseded())
        events.append(
            versions.selectExpr(table_name_expr, unpivot_expr).filter(
                "load_date is not null"
            )
        )
        events.append(
            history.quarantine().selectExpr(
                table_name_expr, "load_date", "'quarantined' as event"
            )
        )

    event_types = ("opened", "changed", "deleted", "quarantined")
    counts = (
        union_by_name(events)
        .groupBy("table_name", "load_date")
        .agg(
            *named_columns(
                **{
                    event_type: f"count_if(event = '{event_type}')"
                    for event_type in event_types
                }
            )
        )
    )
    cumulative_window = "over (partition by table_name order by load_date)"
    return counts.select(
        "table_name",
        "load_date",
        *named_columns(
            inserted_keys="opened - changed",
            changed_keys="changed",
            unchanged_keys=f"sum(opened - changed - deleted) {cumulative_window} - opened",
            deleted_keys="deleted",
            quarantined_rows="quarantined",
            open_versions=f"sum(opened - changed - deleted) {cumulative_window}",
            total_versions=f"sum(opened) {cumulative_window}",
        ),
    )


def snapshot_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every load of all eight tables into their histories and return the load log.

    The log has one row per table and load, with counts of inserted, changed, unchanged and deleted keys,
    quarantined rows, and the size of the history after the merge.
    """
    source = Extracts(spark, source_dir)
    lake = Lake.temporary(spark)
    return read_load_log(
        spark,
        run_in_parallel(spark, lambda name: replay_loads(source, lake, name), TABLES),
    )


def _build_history(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return replay_loads(
        Extracts(spark, source_dir), Lake.temporary(spark), table_name
    ).read()


def snapshot_currency_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily exchange rate history, including revised and withdrawn rates."""
    return _build_history(spark, source_dir, "currency_exchange")


def snapshot_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer history. Only address or employment changes open a new version."""
    return _build_history(spark, source_dir, "customer")


def snapshot_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension history. Working days change when holidays are added."""
    return _build_history(spark, source_dir, "date")


def snapshot_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history of order detail lines."""
    return _build_history(spark, source_dir, "order_rows")


def snapshot_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order header history, covering deliveries, corrections and cancellations."""
    return _build_history(spark, source_dir, "orders")


def snapshot_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product history, covering launches, price changes, category changes and deletions."""
    return _build_history(spark, source_dir, "product")


def snapshot_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the history of consolidated sales lines, which feeds all marts."""
    return _build_history(spark, source_dir, "sales")


def snapshot_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store history, covering openings, closures, refits and deletions."""
    return _build_history(spark, source_dir, "store")


def sales_as_of_date(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the sales lines as of a past date, ignoring later corrections and deletions."""
    (history,) = catch_up(Extracts(spark, source_dir), Lake.temporary(spark), ["sales"])
    return history.as_of(as_of)
