"""Incremental updates to the customer history as extracts arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.history.store import History
from tillhouse.storage.lake import Lake
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.landing import LandingZone
from tillhouse.tables import CUSTOMER


class CustomerHistoryStream(StreamJob):
    """Merges customer loads into the history. Loads must arrive in date order, but may be batched in any way.

    Deleted and conflicting keys can only be detected in a complete load. Rows are therefore buffered in a
    landing zone until a later load starts or ``finish`` is called, then merged as in the daily job. Late
    rows for an already merged load fail the job rather than being silently dropped.
    """

    name = "customer_history"
    inputs = (CUSTOMER,)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.landing = LandingZone(self.folder / "landed", CUSTOMER)
        self.history = History(lake, CUSTOMER)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landing.append(
            batch_df,
            batch_id,
            closed_until=max(self.history.load_dates(), default=date.min),
        )
        self._merge(self.landing.load_dates()[:-1])

    def register(self) -> None:
        self.history.register()

    def finish(self) -> None:
        self._merge(self.landing.load_dates())
        self.register()

    def read(self) -> DataFrame:
        return self.history.versions().select(
            *CUSTOMER.key, *CUSTOMER.tracked, "valid_from", "valid_to"
        )

    def _merge(self, complete_dates: list[date]) -> None:
        pending_dates = set(complete_dates) - set(self.history.load_dates())
        if pending_dates:
            self.history.catch_up(self.landing.read(pending_dates), pending_dates)
