"""Change data capture (CDC) feed of sales lines, for consumers that can't process a full extract on every load."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import folder_day, format_folder_date
from tillhouse.functions.money import cast_money
from tillhouse.functions.sql import date_literal, differing_columns, named_columns
from tillhouse.history.store import History
from tillhouse.operators.screening import ROW_STRUCT, collapse_by_key
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import read_folders
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.tables import LINE_KEY, SALES

FEED_DDL = (
    "order_key bigint, line_number int, load_date date, change_type string, changed_columns string, "
    "quantity_delta bigint, revenue_delta decimal(38,4)"
)


def compute_sales_changes(
    previous_load: DataFrame | None, load: DataFrame, load_date: date
) -> DataFrame:
    """Return the inserts, updates and deletes between the valid lines of the previous load, if any, and this one.

    Missing lines and null amounts count as 0, so the cumulative deltas reconcile with each load's totals.
    """
    old, new = (
        collapse_by_key(SALES.declared(df), LINE_KEY).selectExpr(
            *LINE_KEY, f"{ROW_STRUCT} as {alias}"
        )
        for df, alias in (
            (load.limit(0) if previous_load is None else previous_load, "old"),
            (load, "new"),
        )
    )
    return (
        old.join(new, list(LINE_KEY), "full_outer")
        .filter("not old <=> new")
        .select(
            *LINE_KEY,
            *named_columns(
                load_date=date_literal(load_date),
                change_type="case when old is null then 'insert' when new is null then 'delete' else 'update' end",
                changed_columns=(
                    f"if(old is null or new is null, null, {differing_columns('old', 'new', SALES.attributes)})"
                ),
                quantity_delta="coalesce(new.quantity, 0L) - coalesce(old.quantity, 0L)",
                revenue_delta=cast_money(
                    "coalesce(new.net_price * new.quantity, 0) - coalesce(old.net_price * old.quantity, 0)"
                ),
            ),
        )
    )


def write_changes(
    feed: Folder, previous_load: DataFrame | None, load: DataFrame, load_date: date
) -> None:
    """Overwrite the feed's folder for ``load_date`` with that load's changes."""
    feed.replace(
        format_folder_date(load_date),
        compute_sales_changes(previous_load, load, load_date),
    )


def write_merged_changes(feed: Folder, history: History, load_date: date) -> None:
    """Write the changes of an already merged load, comparing only the versions it closed or opened."""
    if load_date not in history.load_dates():
        raise ValueError(
            f"the load of {load_date} has not been merged into the history"
        )
    versions = history.versions(lasting_after=load_date - timedelta(days=1))
    date_sql = date_literal(load_date)
    write_changes(
        feed,
        versions.filter(f"valid_to = {date_sql}"),
        versions.filter(f"valid_from = {date_sql}"),
        load_date,
    )


def read_feed(feed: Folder) -> DataFrame:
    folders = [feed / name for name in feed.names() if folder_day(name)]
    return read_folders(
        feed.spark,
        [folder.path for folder in folders if folder.is_finished()],
        FEED_DDL,
    )


def sales_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a change feed from consecutive sales extracts, with one row per changed line per load.

    Updates list their ``changed_columns``. The cumulative deltas reconcile with each load's totals.
    """
    source = Extracts(spark, source_dir)
    feed = create_scratch_folder(spark, "feed")
    load_dates = source.load_dates("sales")
    loads = [source.load("sales", load_date) for load_date in load_dates]
    run_in_parallel(
        spark,
        lambda args: write_changes(feed, *args),
        zip([None, *loads], loads, load_dates),
    )
    return read_feed(feed)
