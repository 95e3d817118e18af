"""Emit one alert per order as soon as an extract shows it as delivered late or overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import LATE_AFTER_DAYS
from tillhouse.functions.sql import named_columns
from tillhouse.operators.novelty import prefilter_by_keys
from tillhouse.storage.files import Folder
from tillhouse.streaming.job import TableStream, append_batch, is_batch_committed
from tillhouse.tables import LOAD_DATE, ORDERS

ALERTS_DDL = "order_key bigint, alert_date date, waiting_days int, undelivered boolean"


class LateDeliveryAlerts(TableStream):
    """Requires complete loads in date order. The append-only alerts table is the job's only state."""

    name = "late_delivery_alerts"
    inputs = (ORDERS,)
    output_ddl = ALERTS_DDL

    def run(
        self,
        inbox: Folder,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        if files_per_batch:
            raise ValueError(
                "alerts need whole loads, which a limit on files per batch could split"
            )
        super().run(inbox, interval)

    def transform(self, orders_df: DataFrame) -> DataFrame:
        wait_times_df = orders_df.selectExpr(
            "order_key",
            LOAD_DATE,
            f"datediff(coalesce(delivery_date, {LOAD_DATE}), order_date) as waiting_days",
            "delivery_date is null as undelivered",
        )
        return wait_times_df.filter(
            f"order_key is not null and waiting_days > {LATE_AFTER_DAYS}"
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        base = self.output.latest()
        if is_batch_committed(base, batch_id):
            return
        alerts_df = batch_df.groupBy("order_key").agg(
            *named_columns(
                alert_date=f"min({LOAD_DATE})",
                waiting_days=_max_in_first_load("waiting_days"),
                undelivered=_max_in_first_load("undelivered"),
            )
        )
        existing_df = prefilter_by_keys(self.output.read(base), batch_df, ["order_key"])
        append_batch(
            self.output, alerts_df.join(existing_df, "order_key", "left_anti"), batch_id
        )


def _max_in_first_load(column: str) -> str:
    return f"max(struct(-unix_date({LOAD_DATE}), {column})).{column}"
