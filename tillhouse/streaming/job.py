"""Base classes and helpers for streaming jobs: reading extract files and resuming from a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import TableCommit, VersionedTable, schema_ddl
from tillhouse.tables import SourceTable

PARTS_PER_COMPACTION = 8


def read_inbox(
    inbox: Folder, table: SourceTable, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet extracts recursively from ``inbox/<table>``, using the declared schema.

    Producers should write to a name that starts with '_' and rename it when done, so that no batch reads
    a partially written extract.
    """
    reader = inbox.spark.readStream.schema(table.extract_ddl).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest, but late files must always be processed.
    return reader.option("maxFileAge", "36500d").parquet(
        (inbox / table.name).create().path
    )


def is_batch_committed(commit: TableCommit, batch_id: int) -> bool:
    """Return whether ``commit`` was written by this batch or a later one, in which case a replay must be skipped."""
    return commit.notes.get("batch", -1) >= batch_id


def append_batch(
    table: VersionedTable,
    df: DataFrame,
    batch_id: int,
    compact: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a batch idempotently, and compact small partitions once enough of similar size have accumulated.

    A partition is compacted only with others whose combined size is at least its own, so each row is rewritten
    a logarithmic number of times. ``compact`` may drop superseded rows during compaction.
    """
    base = table.latest()
    if is_batch_committed(base, batch_id):
        return
    parts = base.parts | {f"batch {batch_id}": table.stage(df)}
    sizes, names = zip(
        *sorted(
            (sum((table.folder / parts[name]).data_files().values()), name)
            for name in parts
        )
    )
    eligible_counts = [
        count
        for count, total in enumerate(accumulate(sizes), start=1)
        if total >= 2 * sizes[count - 1]
    ]
    if eligible_counts and eligible_counts[-1] >= PARTS_PER_COMPACTION:
        merged_df = table.read_staged(
            [parts.pop(name) for name in names[: eligible_counts[-1]]], schema_ddl(df)
        )
        parts[f"up to batch {batch_id}"] = table.stage(
            compact(merged_df) if compact else merged_df.hint("rebalance")
        )
    table.publish(base, schema_ddl(df), parts, batch=batch_id)


class StreamJob(ABC):
    """Base class for jobs that stream extracts into tables.

    After a restart, Spark replays the unfinished micro-batch. Every job writes its batches idempotently,
    which gives exactly-once results.
    """

    name: str
    inputs: tuple[SourceTable, ...]
    output_mode = "append"

    def __init__(self, lake: Lake):
        self.lake = lake
        self.folder = lake.root / "streams" / self.name

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the stream whose batches are passed to ``store_batch``, given one stream per input."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def register(self) -> None:
        """Register the current output in the catalog, if it is a table."""

    def finish(self) -> None:
        """Signal the end of the input streams. This is a no-op unless the job buffers input."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or by default process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_register)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        inbox: Folder,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process files from ``inbox``, blocking until the query terminates or fails."""
        query = self.start(
            *(read_inbox(inbox, table, files_per_batch) for table in self.inputs),
            interval=interval,
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _store_and_register(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_batch(batch_df, batch_id)
        self.register()


class TableStream(StreamJob):
    """A streaming job that writes to the versioned table ``output``, registered as ``streams.<name>``."""

    output_ddl: str

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.output = VersionedTable(self.folder / "output", self.output_ddl)

    def read(self) -> DataFrame:
        return self.output.read()

    def register(self) -> None:
        self.lake.register_view("streams", self.name, self.output.as_sql())
