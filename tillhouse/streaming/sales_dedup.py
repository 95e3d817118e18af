"""Streaming deduplication of sales rows that repeat across full extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import is_complete_key
from tillhouse.operators.novelty import (
    build_range_filter,
    prefilter_by_keys,
    find_new_rows,
)
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialized
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming.job import TableStream, append_batch, is_batch_committed
from tillhouse.tables import LINE_KEY, LOAD_DATE, SALES


class SalesDedup(TableStream):
    """Emits each distinct version of a sales line once, and quarantines rows with an incomplete key.

    Duplicates must be dropped however late they arrive, so no watermark could bound a state store. The job
    deduplicates against its own output instead, and shuffles only the versions of lines in the current batch.
    """

    name = "sales_dedup"
    inputs = (SALES,)
    output_ddl = SALES.ddl

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.quarantine = VersionedTable(self.folder / "quarantine", SALES.extract_ddl)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        base = self.output.latest()
        if is_batch_committed(base, batch_id):
            return
        with materialized(batch_df) as sales_df:
            append_batch(
                self.quarantine,
                sales_df.filter(f"not {is_complete_key(LINE_KEY)}"),
                batch_id,
            )
            valid_df = sales_df.filter(is_complete_key(LINE_KEY)).drop(LOAD_DATE)
            existing_df = prefilter_by_keys(
                self.output.read(base).filter(
                    build_range_filter(valid_df, "order_key")
                ),
                valid_df,
                LINE_KEY,
            )
            append_batch(
                self.output,
                find_new_rows(valid_df, existing_df).sortWithinPartitions("order_key"),
                batch_id,
            )
