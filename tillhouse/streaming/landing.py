"""A landing zone for incoming rows, partitioned by load date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from tillhouse.functions.dates import folder_day, format_folder_date
from tillhouse.functions.money import cast_money
from tillhouse.functions.sql import named_columns
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import read_folders
from tillhouse.storage.lake import Lake
from tillhouse.streaming.job import StreamJob
from tillhouse.tables import LOAD_DATE, ORDER_ROWS, SourceTable


class ClosedLoadError(ValueError):
    """Raised when late rows arrive for a load that is already considered complete."""


class LandingZone:
    """Stores raw rows under ``yyyyMMdd/batch-N``."""

    def __init__(self, folder: Folder, table: SourceTable):
        self.folder = folder
        self.table = table

    def append(
        self, batch_df: DataFrame, batch_id: int, closed_until: date = date.min
    ) -> None:
        """Partition a batch by load date in one pass and land it, skipping partitions landed by an earlier attempt.

        If any new partition is dated on or before ``closed_until``, land nothing and raise ``ClosedLoadError``.
        """
        with self.folder.workspace() as workspace:
            staged = workspace / "rows"
            staged.write(
                batch_df.withColumn("day", date_format(LOAD_DATE, "yyyyMMdd")), "day"
            )
            name = f"batch-{batch_id}"
            pending = {
                day: partition
                for day, partition in staged.partitions("day").items()
                if not (self.folder / day).exists(name)
            }
            if late_days := [
                day for day in pending if day <= format_folder_date(closed_until)
            ]:
                raise ClosedLoadError(
                    f"{self.table.name}: rows of {late_days[0]} came after {closed_until} was merged"
                )
            for day, partition in pending.items():
                partition.move_to(self.folder / day / name)

    def load_dates(self) -> list[date]:
        return list(filter(None, map(folder_day, self.folder.names())))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        date_folders = [
            self.folder / format_folder_date(day)
            for day in (self.load_dates() if days is None else days)
        ]
        batch_paths = [
            (folder / name).path
            for folder in date_folders
            for name in folder.subfolders()
        ]
        return read_folders(self.folder.spark, batch_paths, self.table.extract_ddl)


class OrderRowLanding(StreamJob):
    """Lands order details unchanged, preserving duplicates and late-arriving rows."""

    name = "order_row_landing"
    inputs = (ORDER_ROWS,)

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.landing = LandingZone(self.folder / "landed", ORDER_ROWS)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landing.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return control totals per load, for reconciliation with the source system."""
        landed_df = self.landing.read()
        return (
            landed_df.groupBy(*landed_df.columns)
            .count()
            .groupBy(LOAD_DATE)
            .agg(
                *named_columns(
                    row_count="sum(count)",
                    distinct_rows="count(*)",
                    total_quantity="coalesce(sum(count * quantity), 0)",
                    total_amount=cast_money(
                        "coalesce(sum(count * quantity * net_price), 0)"
                    ),
                )
            )
        )
