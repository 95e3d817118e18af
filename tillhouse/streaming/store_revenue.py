"""Daily revenue per store, updated incrementally as late order lines and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import is_complete_key
from tillhouse.functions.money import REVENUE, sum_or_zero
from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.operators.novelty import build_range_filter, prefilter_by_keys
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialized
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.job import TableStream, append_batch, is_batch_committed
from tillhouse.tables import LINE_KEY, LOAD_DATE, SALES

GROUP_COLUMNS = ("order_date", "store_key", "currency_code")
TOTALS_DDL = (
    "order_date date, store_key bigint, currency_code string, line_count bigint, order_count bigint, "
    "revenue decimal(38,4)"
)
LINE_FIELDS = ", ".join(f"{name}: {SALES.columns[name]}" for name in SALES.attributes)
LINES_DDL = f"order_key bigint, line_number int, loaded int, line struct<{LINE_FIELDS}>"


class DailyStoreRevenue(TableStream):
    """Aggregate daily revenue per store from sales rows that may arrive out of order.

    Each order line uses its latest load, and is excluded if that load has conflicting rows for it.

    Line state is stored in a changelog. Each micro-batch reads the state of its own orders, appends the lines whose
    latest state changed, and updates the totals by the delta between those orders before and after the batch. Distinct
    order counts are updated the same way. Superseded states are dropped when the changelog is compacted.
    """

    name = "daily_store_revenue"
    inputs = (SALES,)
    output_ddl = TOTALS_DDL

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.lines = VersionedTable(self.folder / "lines", LINES_DDL)

    def transform(self, sales_df: DataFrame) -> DataFrame:
        return sales_df.filter(is_complete_key(LINE_KEY)).selectExpr(
            *LINE_KEY,
            f"unix_date({LOAD_DATE}) as loaded",
            f"struct({quoted_names(SALES.attributes)}) as line",
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the totals and line state for a micro-batch.

        Line state is committed last so that a retried batch still reads the previous state.
        """
        lines_version = self.lines.latest()
        if is_batch_committed(lines_version, batch_id):
            return
        with materialized(batch_df) as incoming_df:
            stored_df = prefilter_by_keys(
                self.lines.read(lines_version).filter(
                    build_range_filter(incoming_df, "order_key")
                ),
                incoming_df,
                ["order_key"],
            )
            combined_df = stored_df.selectExpr("*", "true as is_stored").unionByName(
                incoming_df, allowMissingColumns=True
            )
            states_df = combined_df.groupBy(*LINE_KEY).agg(
                *named_columns(
                    before=_latest_line_expr("is_stored"),
                    after=_latest_line_expr("true"),
                )
            )
            with materialized(states_df) as before_after_df:
                self._move_totals(before_after_df, batch_id)
                changed_df = before_after_df.filter("not before <=> after").select(
                    *LINE_KEY, "after.*"
                )
                append_batch(
                    self.lines,
                    changed_df.sortWithinPartitions("order_key"),
                    batch_id,
                    _get_latest_lines,
                )

    def _move_totals(self, before_after_df: DataFrame, batch_id: int) -> None:
        totals_version = self.output.latest()
        if not is_batch_committed(totals_version, batch_id):
            grouped = (
                self.output.read(totals_version)
                .unionByName(_compute_deltas(before_after_df))
                .groupBy(*GROUP_COLUMNS)
            )
            totals_df = grouped.agg(
                *named_columns(
                    line_count="sum(line_count)",
                    order_count="sum(order_count)",
                    revenue=sum_or_zero("revenue"),
                )
            )
            self.output.replace(
                totals_df.filter("line_count > 0"), totals_version, batch=batch_id
            )


def _latest_line_expr(condition: str) -> str:
    """Build a SQL aggregate that selects a line's latest load among the rows matching ``condition``.

    ``line`` is null if rows in that load conflict. It stays null for that load because nulls sort first.
    """
    max_expr = f"(max(struct(loaded, line)) filter (where {condition}))"
    min_expr = f"(min(struct(-loaded, line)) filter (where {condition}))"
    return f"struct({max_expr}.loaded as loaded, if({min_expr}.line = {max_expr}.line, {max_expr}.line, null) as line)"


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*LINE_KEY)
        .agg(*named_columns(newest=_latest_line_expr("true")))
        .select(*LINE_KEY, "newest.*")
    )


def _compute_deltas(before_after_df: DataFrame) -> DataFrame:
    """Compute each order's delta to the group totals from all its lines ``before`` and ``after`` the batch."""
    signed_lines_df = before_after_df.selectExpr(
        "order_key", "stack(2, -1L, before.line, 1L, after.line) as (sign, line)"
    )
    return (
        signed_lines_df.filter("line is not null")
        .select("order_key", "sign", "line.*")
        .groupBy(*GROUP_COLUMNS, "order_key")
        .agg(
            *named_columns(
                line_count="sum(sign)",
                order_count="(min(sign) + max(sign)) div 2",
                revenue=sum_or_zero(f"if(sign > 0, {REVENUE}, -{REVENUE})"),
            )
        )
        .drop("order_key")
    )
