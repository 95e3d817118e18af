"""Compact expired bronze copies into one archive per table, from which any load can be restored exactly.

Full extracts mostly duplicate the previous day, so the archive stores each distinct row once, with its count per load.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillhouse.bronze.copies import Bronze
from tillhouse.functions.dates import date_array
from tillhouse.functions.sql import date_literal, named_columns, quoted
from tillhouse.session import run_in_parallel
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import (
    union_with_table_name,
    has_same_rows,
    create_small_df,
    union_by_name,
)
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import DEFAULT_PARTITION, VersionedTable, schema_ddl
from tillhouse.tables import LOAD_DATE, TABLES

RETENTION_DAYS = 30
# Maps each load date to the row's occurrence count in that load.
OCCURRENCES_COLUMN = "_times"
DAY_COLUMN = "_day"
COPIES_PER_ARRAY = 1 << 16
# Two counters take the same space as a date and one counter, so aggregating two days needs no extra memory per row.
DAYS_PER_AGGREGATION = 2


class ArchiveMismatchError(RuntimeError):
    """The staged archive failed to restore a load exactly and was not published."""


class Archive:
    def __init__(self, bronze: Bronze, table: str):
        self.bronze = bronze
        self.table = table
        self.stored = VersionedTable(
            bronze.lake.root / "archive" / f"{bronze.schema}.{table}"
        )

    def load_dates(self) -> list[date]:
        return sorted(
            map(date.fromisoformat, self.stored.latest().notes.get("loads", {}))
        )

    def take_expired(self, retention_days: int = RETENTION_DAYS) -> list[str]:
        """Archive the copies that are more than ``retention_days`` older than the table's latest load.

        The archive is published atomically, and only after every copy passes round-trip verification, so an
        interrupted run loses no data and can be retried. For a persistent lake, returns the expired folder paths
        for the operator to delete.
        """
        days = self.bronze.load_dates(self.table)
        expired_days = [
            day for day in days if day < days[-1] - timedelta(retention_days)
        ]
        self._add(expired_days)
        folders = (self.bronze.folder(self.table, day) for day in expired_days)
        return [folder.path for folder in folders if not folder.discard()]

    def restore(self, day: date) -> DataFrame:
        """Restore the load for ``day`` with its original schema, using only the archive."""
        version = self.stored.latest()
        if (
            load_metadata := version.notes.get("loads", {}).get(day.isoformat())
        ) is None:
            raise FileNotFoundError(f"the archive of {self.table} has no load of {day}")
        return _restored(
            self.stored.read(version), [day], load_metadata["columns"]
        ).drop(DAY_COLUMN)

    def _add(self, days: Iterable[date]) -> None:
        base_version = self.stored.latest()
        loads = dict(base_version.notes.get("loads", {}))
        copy_ids = {day: self.bronze.copy_id(self.table, day) for day in days}
        pending_days = [
            day
            for day in copy_ids
            if loads.get(day.isoformat(), {}).get("copy") != copy_ids[day]
        ]
        if not pending_days:
            return
        batches = (
            pending_days[start : start + DAYS_PER_AGGREGATION]
            for start in range(0, len(pending_days), DAYS_PER_AGGREGATION)
        )
        batch_counts = [
            _count_row_occurrences(self.bronze.extracts(self.table, batch), batch)
            for batch in batches
        ]
        merged_df = _merged(
            batch_counts,
            self.stored.read(base_version) if base_version.number else None,
            pending_days,
        )
        staged = self.stored.stage(merged_df)
        copies = {day: self.bronze.read(self.table, day) for day in pending_days}
        self._verify(self.stored.read_staged([staged], schema_ddl(merged_df)), copies)
        loads |= {
            day.isoformat(): {"copy": copy_ids[day], "columns": schema_ddl(copies[day])}
            for day in pending_days
        }
        self.stored.publish(
            base_version,
            schema_ddl(merged_df),
            {DEFAULT_PARTITION: staged},
            loads=loads,
        )

    def _verify(self, archived: DataFrame, copies: Mapping[date, DataFrame]) -> None:
        """Raise unless every copy can be restored exactly. Loads with the same schema share one archive scan."""
        days_by_schema: dict[str, list[date]] = {}
        for day, copy_df in copies.items():
            days_by_schema.setdefault(schema_ddl(copy_df), []).append(day)
        for ddl, days in days_by_schema.items():
            expected_df = union_by_name(
                copies[day].select("*", lit(day).alias(DAY_COLUMN)) for day in days
            )
            if not has_same_rows(
                expected_df, _restored(archived, days, ddl), count_first=False
            ):
                formatted_days = " or ".join(map(str, days))
                raise ArchiveMismatchError(
                    f"{self.table}: the load of {formatted_days} would not come back as it is"
                )


def _count_row_occurrences(extracts: DataFrame, days: list[date]) -> DataFrame:
    """Deduplicate the loads for ``days``, recording each row's per-load counts in ``OCCURRENCES_COLUMN``.

    Duplicates are partially aggregated before the shuffle.
    """
    count_entries = ", ".join(
        f"{day}, count_if({LOAD_DATE} = {day})" for day in map(date_literal, days)
    )
    occurrences_expr = f"map_filter(map({count_entries}), (day, times) -> times > 0)"
    return extracts.groupBy(*map(quoted, extracts.drop(LOAD_DATE).columns)).agg(
        *named_columns(**{OCCURRENCES_COLUMN: occurrences_expr})
    )


def _merged(
    counted: list[DataFrame], archived: DataFrame | None, days: list[date]
) -> DataFrame:
    """Merge the ``counted`` loads into the archived rows, replacing any existing counts for ``days``."""
    dfs = list(counted)
    if archived is not None:
        other_days_expr = f"map_filter({OCCURRENCES_COLUMN}, (day, times) -> not array_contains({date_array(days)}, day))"
        dfs.insert(
            0,
            archived.withColumn(OCCURRENCES_COLUMN, expr(other_days_expr)).filter(
                f"size({OCCURRENCES_COLUMN}) > 0"
            ),
        )
    if len(dfs) == 1:
        return dfs[0]
    combined_df = union_by_name(dfs)
    merge_maps_expr = (
        f"map_from_entries(flatten(collect_list(map_entries({OCCURRENCES_COLUMN}))))"
    )
    return combined_df.groupBy(
        *map(quoted, combined_df.drop(OCCURRENCES_COLUMN).columns)
    ).agg(*named_columns(**{OCCURRENCES_COLUMN: merge_maps_expr}))


def _restored(archived: DataFrame, days: list[date], ddl: str) -> DataFrame:
    """Reconstruct the loads for ``days``, with each row's load date in ``DAY_COLUMN``.

    Rows are exploded in two stages to keep array sizes bounded regardless of the duplicate count.
    """
    return (
        archived.selectExpr(
            "*", f"explode({OCCURRENCES_COLUMN}) as ({DAY_COLUMN}, _copies)"
        )
        .filter(col(DAY_COLUMN).isin(days))
        .withColumn(
            "_first", expr(f"explode(sequence(1L, _copies, {COPIES_PER_ARRAY}))")
        )
        .withColumn(
            "_copy",
            expr(
                f"explode(sequence(_first, least(_first + {COPIES_PER_ARRAY - 1}, _copies)))"
            ),
        )
        .select(
            *(
                col(quoted(field.name)).cast(field.dataType)
                for field in StructType.fromDDL(ddl)
            ),
            DAY_COLUMN,
        )
    )


def bronze_archive_restore(
    spark: SparkSession, source_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Ingest every load, archive the expired ones, and report each load's row counts from its final location.

    ``added_rows`` is an archived load's incremental storage cost: its distinct rows that appear in no earlier load.
    """
    source = Extracts(spark, source_dir)
    bronze = Bronze(Lake.temporary(spark))
    empty_df = create_small_df(
        spark, [], f"{LOAD_DATE} date, stored_in string, times bigint, is_new int"
    )

    def archive_and_count_rows(table: str) -> DataFrame:
        for day in source.load_dates(table):
            bronze.write(table, day, source.load(table, day))
        archive = Archive(bronze, table)
        count_dfs = [empty_df]
        archive.take_expired(retention_days)
        if archive.load_dates():
            archived_counts = archive.stored.read().selectExpr(
                f"explode({OCCURRENCES_COLUMN}) as ({LOAD_DATE}, times)",
                OCCURRENCES_COLUMN,
            )
            is_new_expr = (
                f"int({LOAD_DATE} = array_min(map_keys({OCCURRENCES_COLUMN})))"
            )
            count_dfs.append(
                archived_counts.selectExpr(
                    LOAD_DATE,
                    "'archive' as stored_in",
                    "times",
                    f"{is_new_expr} as is_new",
                )
            )
        if days := bronze.load_dates(table):
            retained_df = bronze.extracts(table, days)
            retained_counts = retained_df.groupBy(*retained_df.columns).count()
            count_dfs.append(
                retained_counts.selectExpr(
                    LOAD_DATE, "'folder' as stored_in", "count as times"
                )
            )
        return union_by_name(count_dfs)

    row_counts = union_with_table_name(
        dict(
            zip(
                TABLES,
                run_in_parallel(spark, archive_and_count_rows, TABLES),
                strict=True,
            )
        )
    )
    return row_counts.groupBy("table_name", LOAD_DATE, "stored_in").agg(
        *named_columns(
            row_count="sum(times)", distinct_rows="count(*)", added_rows="sum(is_new)"
        )
    )
