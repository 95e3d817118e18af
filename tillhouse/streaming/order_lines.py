"""Build sales lines by joining the order header and order detail streams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import is_complete_key
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.novelty import (
    build_range_filter,
    prefilter_by_keys,
    find_new_rows,
)
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import PARTITION_COLUMN, VersionedTable
from tillhouse.streaming.job import TableStream, append_batch, is_batch_committed
from tillhouse.tables import LOAD_DATE, ORDERS, ORDER_ROWS, SALES

JOINED_COLUMNS = {
    name: dtype for name, dtype in SALES.columns.items() if name != "exchange_rate"
} | {LOAD_DATE: "date"}
JOINED_DDL = ", ".join(f"{name} {dtype}" for name, dtype in JOINED_COLUMNS.items())
ARRIVALS_DDL = f"{JOINED_DDL}, is_header boolean"


class OrderLineJoin(TableStream):
    """Joins order lines to headers on order key and load date, after removing exact duplicates.

    The distinct rows of both streams are stored per load, and each batch joins its new rows to those of
    the same loads, so either stream may lag indefinitely. A stream-stream join would process all lines
    of an order in one task, whereas this join can spread a skewed order across tasks.
    """

    name = "order_line_join"
    inputs = (ORDERS, ORDER_ROWS)
    output_ddl = JOINED_DDL

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.arrivals = VersionedTable(self.folder / "arrivals", ARRIVALS_DDL)

    def transform(self, orders_df: DataFrame, order_rows_df: DataFrame) -> DataFrame:
        headers = orders_df.filter(is_complete_key(ORDERS.key)).selectExpr(
            "*", "true as is_header"
        )
        lines = order_rows_df.filter(is_complete_key(ORDER_ROWS.key)).selectExpr(
            "*", "false as is_header"
        )
        return headers.unionByName(lines, allowMissingColumns=True)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join and store new rows. ``arrivals`` is committed last, so a retried batch finds the same new rows."""
        base = self.arrivals.latest()
        if is_batch_committed(base, batch_id):
            return
        load_dates = tuple(
            str(row[0]) for row in batch_df.select(LOAD_DATE).distinct().collect()
        )
        existing_df = self.arrivals.read(
            base, [name for name in base.parts if name.startswith(load_dates)]
        )
        existing_df = prefilter_by_keys(
            existing_df.filter(build_range_filter(batch_df, "order_key")),
            batch_df,
            ["order_key", LOAD_DATE],
        )
        to_stage_df = find_new_rows(batch_df, existing_df).selectExpr(
            "*", f"{LOAD_DATE} as {PARTITION_COLUMN}"
        )
        staged = self.arrivals.stage_parts(
            to_stage_df.sortWithinPartitions(PARTITION_COLUMN, "is_header", "order_key")
        )

        new_df = self.arrivals.read_staged(staged.values(), ARRIVALS_DDL)
        joined_df = _join_lines_to_headers(
            lines=new_df, headers=existing_df.unionByName(new_df)
        ).unionByName(_join_lines_to_headers(lines=existing_df, headers=new_df))
        append_batch(self.output, joined_df, batch_id)
        new_partitions = {
            f"{load_date} batch {batch_id}": folder
            for load_date, folder in staged.items()
        }
        self.arrivals.publish(
            base, ARRIVALS_DDL, base.parts | new_partitions, batch=batch_id
        )


def _join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the line rows in ``lines`` to the header rows in ``headers``. Each input may contain both row types."""
    joined_df = skew_aware_join(
        lines.filter("not is_header").select(*ORDER_ROWS.columns, LOAD_DATE),
        headers.filter("is_header").select(*ORDERS.columns, LOAD_DATE),
        on=["order_key", LOAD_DATE],
        spread_by=list(ORDER_ROWS.columns),
    )
    return joined_df.select(*JOINED_COLUMNS)
