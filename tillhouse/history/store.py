"""Storage for the SCD Type 2 history of one source table.

Open versions are stored in one folder, and each merge adds a folder of the versions it closed. Merge cost therefore
depends on the open versions and the new load, not on the length of the history, and current-state queries never
scan closed versions. Rows with null or conflicting keys are quarantined alongside them. Everything is committed
atomically, together with the metadata that records which loads have been applied.

A same-day correction is merged like a new load. Versions that opened and closed on that day have an empty validity
interval, so they are stored separately as superseded: consumers see them, but date-based queries don't.

Most rows of a full extract are unchanged. A daily merge therefore prefilters: it finds the keys that differ, selects
their rows in one pass, and validates, joins and quarantines only those. Other open versions are copied without a
shuffle.

When prefiltering isn't worthwhile, a large table's open versions are bucketed to match the merge's partitioning.
The next merge then shuffles only its load, provided that the number of shuffle partitions has stayed the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, explode_outer, expr, lit

from tillhouse.functions.keys import hashed_key, is_complete_key, version_id
from tillhouse.functions.sql import date_literal, quoted
from tillhouse.operators.blanking import (
    redact_attributes,
    redact_loads,
    redact_quarantine,
    redact_versions,
)
from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.operators.novelty import KeyBloomFilter, build_bloom_filter_if_selective
from tillhouse.operators.screening import (
    CONFLICTS,
    ROW_STRUCT,
    semi_join_keys,
    anti_join_keys,
)
from tillhouse.operators.versions import (
    VALIDITY_COLUMNS,
    VALIDITY_DDL,
    merge_versions,
    backfill_load,
    find_keys_to_merge,
    with_open_validity,
    source_column_exprs,
    valid_on,
    build_versions,
)
from tillhouse.session import shuffle_partitions
from tillhouse.storage.buckets import BucketedStore
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import computed_once, materialize, materialized
from tillhouse.storage.versioned import PARTITION_COLUMN, TableCommit, VersionedTable
from tillhouse.tables import LOAD_DATE, MissingColumnsError, SourceTable

HISTORY_DATABASE = "snapshots"
# Below this size per bucket, bucketing would create many small files just to avoid a cheap shuffle.
MIN_BUCKET_BYTES = 8 * 2**20
# Below this load size, the prefiltering jobs cost more than merging all keys.
MIN_SIFTED_BYTES = 2 * 2**20

OPEN = "open"
CLOSED = "closed"
SUPERSEDED = "superseded"
# Keys whose attributes must never be stored.
ERASED = "erased"
QUARANTINE = "quarantine"
# Conflicting keys with more than two rows. Deduplication doesn't retain their rows.
SKEWED = "crowded"
STATE = f"case when valid_to is null then '{OPEN}' when valid_to = valid_from then '{SUPERSEDED}' else '{CLOSED}' end"


class LateLoadError(ValueError):
    """Raised when a load is older than one already merged. Use ``History.backfill`` instead."""


class ModifiedLoadError(ValueError):
    """Raised when a load has changed since it was merged and later loads already depend on it."""


class MassDeletionError(ValueError):
    """Raised when a load is missing so many keys that it was probably truncated."""


class MergeOptions(NamedTuple):
    """Schema evolution and deletion threshold settings for a merge.

    With ``follow_source``, new source columns are added and tracked instead of ignored.
    A merge that would delete more than ``max_deleted_share`` of the open versions is rejected.
    """

    follow_source: bool = False
    max_deleted_share: float | None = None


class StagedMerge(NamedTuple):
    """A merge whose output is written but not yet committed."""

    base: TableCommit
    table: SourceTable
    parts: dict[str, str]
    days: list[date]
    buckets: BucketedStore | None = None
    copy_id: str | None = None


class History:
    def __init__(
        self, lake: Lake, table: SourceTable, options: MergeOptions = MergeOptions()
    ):
        self.lake = lake
        self.table = table
        self.options = options
        self.stored = VersionedTable(
            lake.root / "silver" / table.name, _stored_ddl(table)
        )

    def apply(
        self, load: DataFrame, run_date: date, copy_id: str | None = None
    ) -> bool:
        """Merge the full extract for ``run_date``. Reapplying the same load is a no-op.

        ``copy_id`` identifies the load's content. If the latest date was applied with a different ID, this load
        is merged as a correction.
        """
        return self.catch_up(
            load.withColumn(LOAD_DATE, lit(run_date)), [run_date], copy_id
        )

    def catch_up(
        self, extracts: DataFrame, days: Iterable[date], copy_id: str | None = None
    ) -> bool:
        """Merge the pending loads among ``days`` and return whether there were any.

        Equivalent to applying them one by one, but the open versions are read and written only once.
        """
        staged = self.stage(extracts, days, copy_id)
        if staged:
            self._refuse_mass_deletion(staged)
            self.commit(staged)
        return staged is not None

    def stage(
        self, extracts: DataFrame, days: Iterable[date], copy_id: str | None = None
    ) -> StagedMerge | None:
        """Merge the pending loads and write the output without committing it."""
        base = self.stored.latest()
        applied_dates = _get_applied_load_dates(base)
        pending_dates = sorted(
            {day for day in days if not _is_load_applied(base, day, copy_id)}
        )
        if not pending_dates:
            return None
        if pending_dates[0] in applied_dates[:-1]:
            raise ModifiedLoadError(
                f"{self.table.name}: the load of {pending_dates[0]} changed after later ones were merged"
            )
        if applied_dates and pending_dates[0] < applied_dates[-1]:
            raise LateLoadError(
                f"{self.table.name}: the load of {pending_dates[0]} comes after that of {applied_dates[-1]}"
            )

        table = self._table_for(extracts, base)
        raw_loads = _select_loads(extracts, table, pending_dates)
        loads, rejected_dfs = self._without_erased(base, raw_loads, table)
        stored = self._open_by_key(base, table) if OPEN in base.parts else None
        tracks_new_columns = stored is not None and not set(
            table.tracked or table.columns
        ) <= set(base.notes["columns"])
        replaced_parts = _get_parts_by_kind(base, f"{QUARANTINE} {pending_dates[0]}")
        if replaced_parts:
            rejected_dfs.append(
                self.stored.read(base, replaced_parts).filter(
                    f"valid_from < {date_literal(pending_dates[0])}"
                )
            )

        use_prefilter = (
            len(pending_dates) == 1
            and not tracks_new_columns
            and self._is_worth_sifting(base, raw_loads, table)
        )
        merge_inputs = (
            _split_merge_candidates(loads, stored, table, pending_dates[0])
            if use_prefilter
            else nullcontext((loads, stored, None))
        )
        with merge_inputs as (incoming, existing, unchanged):
            versions = build_versions(incoming, table, pending_dates)
            if existing is not None:
                versions = merge_versions(
                    existing,
                    versions,
                    table,
                    pending_dates[0],
                    renew_all=tracks_new_columns,
                )
            buckets = self._buckets_for(raw_loads) if unchanged is None else None
            new_parts = self._write(
                base,
                versions,
                incoming,
                rejected_dfs,
                table,
                pending_dates[-1],
                received=pending_dates[-1],
                buckets=buckets,
            )
            if unchanged is not None:
                new_parts[OPEN] = self._add_open(new_parts.get(OPEN), unchanged)
        retained_parts = {
            part: folder
            for part, folder in base.parts.items()
            if part not in (OPEN, *replaced_parts)
        }
        return StagedMerge(
            base, table, retained_parts | new_parts, pending_dates, buckets, copy_id
        )

    def commit(self, staged: StagedMerge) -> None:
        new_copy_ids = (
            {staged.days[-1].isoformat(): staged.copy_id} if staged.copy_id else {}
        )
        self.stored.publish(
            staged.base,
            _stored_ddl(staged.table),
            staged.parts,
            loads=[
                day.isoformat()
                for day in sorted({*_get_applied_load_dates(staged.base), *staged.days})
            ],
            copies=staged.base.notes.get("copies", {}) | new_copy_ids,
            columns=staged.table.columns,
            buckets=staged.buckets and staged.buckets.count,
        )

    def backfill(
        self, extracts: DataFrame, day: date, copy_id: str | None = None
    ) -> bool:
        """Merge a late-arriving load as if it had arrived in order.

        ``extracts`` must also contain the next load: a version that now opens on that date needs untracked
        values that the history never stored. Folders of versions that were closed earlier aren't rewritten.
        """
        base = self.stored.latest()
        next_date = next(
            (
                load_date
                for load_date in _get_applied_load_dates(base)
                if load_date > day
            ),
            None,
        )
        if next_date is None or day in _get_applied_load_dates(base):
            return self.catch_up(extracts, [day], copy_id)
        table = self._table_for(extracts, base)
        stored = self._versions_after(base, day)
        is_next_load_missing = _select_loads(extracts, table, [next_date]).isEmpty()
        if (
            is_next_load_missing
            and not stored.filter(valid_on(date_literal(next_date))).isEmpty()
        ):
            raise ValueError(
                f"{table.name}: backfilling {day} needs the load of {next_date} as well"
            )

        loads, rejected_dfs = self._without_erased(
            base, _select_loads(extracts, table, [day, next_date]), table
        )
        backfilled = backfill_load(stored, loads, table, day, next_date)
        late_load = _select_loads(loads, table, [day])
        rejected_dfs = [
            df.filter(f"valid_from = {date_literal(day)}") for df in rejected_dfs
        ]
        new_parts = self._write(
            base,
            backfilled,
            late_load,
            rejected_dfs,
            table,
            closed_by=_get_applied_load_dates(base)[-1],
            received=day,
        )
        replaced_parts = _get_parts_valid_after(base, day)
        retained_parts = {
            part: folder
            for part, folder in base.parts.items()
            if part not in replaced_parts
        }
        self.commit(
            StagedMerge(base, table, retained_parts | new_parts, [day], copy_id=copy_id)
        )
        return True

    def erase(self, keys: DataFrame, extracts: DataFrame) -> bool:
        """Redact all attributes of ``keys`` in past and future loads. Return whether any key was newly erased.

        A quarantined row with a null key is also redacted if it otherwise matches an erased key's row from the
        same load in ``extracts``. The whole history is rewritten, so that no folder still referenced by the table
        has ever contained an erased value.
        """
        base = self.stored.latest()
        table = replace(
            self.table, columns=base.notes.get("columns", self.table.columns)
        )
        requested_keys = keys.select(
            *(col(name).cast(table.columns[name]) for name in table.key)
        )
        already_erased = self._erased_keys(base)
        erased_keys = materialize(
            already_erased.unionByName(
                requested_keys.filter(is_complete_key(table.key))
            ).distinct()
        )
        if erased_keys.count() == already_erased.count():
            return False
        versions = redact_versions(self.versions(), erased_keys, table)
        versions = versions.unionByName(anti_join_keys(self.superseded(), erased_keys))
        quarantine = redact_quarantine(
            self.quarantine(), table.declared(extracts, LOAD_DATE), erased_keys, table
        )
        output_dfs = [
            versions.withColumn(PARTITION_COLUMN, expr(STATE)),
            quarantine.withColumnRenamed(LOAD_DATE, "valid_from").withColumn(
                PARTITION_COLUMN, lit(QUARANTINE)
            ),
            erased_keys.withColumn(PARTITION_COLUMN, lit(ERASED)),
        ]
        latest_date = max(_get_applied_load_dates(base), default=date.min)
        parts = _name_part_folders(
            self.stored.stage_parts(union_by_name(output_dfs)),
            base,
            closed_by=latest_date,
            received=latest_date,
        )
        self.commit(StagedMerge(base, table, parts, []))
        return True

    def blank_erased(self, rows: DataFrame) -> DataFrame:
        """Redact the attributes of erased keys in rows of this table that come from outside the history."""
        commit = self.stored.latest()
        if ERASED not in commit.parts:
            return rows
        erased_keys = self._erased_keys(commit)
        return anti_join_keys(rows, erased_keys).unionByName(
            redact_attributes(semi_join_keys(rows, erased_keys), self.table)
        )

    def load_dates(self) -> list[date]:
        """Return the applied load dates in ascending order."""
        return _get_applied_load_dates(self.stored.latest())

    def copy_id(self, day: date) -> str | None:
        """Return the copy ID recorded when the load for ``day`` was applied."""
        return self.copy_ids().get(day)

    def copy_ids(self) -> dict[date, str | None]:
        """Return the copy ID of each applied load, by load date."""
        commit = self.stored.latest()
        return {
            day: commit.notes.get("copies", {}).get(day.isoformat())
            for day in _get_applied_load_dates(commit)
        }

    def holds(self, day: date, copy_id: str) -> bool:
        """Return whether the load for ``day`` was applied, either with this copy ID or without one."""
        return _is_load_applied(self.stored.latest(), day, copy_id)

    def versions(self, lasting_after: date = date.min) -> DataFrame:
        """Return open and closed versions, excluding any closed on or before ``lasting_after``."""
        return self._versions_after(self.stored.latest(), lasting_after).filter(
            f"valid_to is null or valid_to > {date_literal(lasting_after)}"
        )

    def open_versions(self) -> DataFrame:
        return self.stored.read(parts=[OPEN])

    def superseded(self) -> DataFrame:
        """Return the versions that a correction closed on the same day they opened."""
        commit = self.stored.latest()
        return self.stored.read(commit, _get_parts_by_kind(commit, SUPERSEDED))

    def as_of(self, day: date) -> DataFrame:
        """Return the versions that were valid on ``day``."""
        return (
            self.versions(lasting_after=day)
            .filter(valid_on(date_literal(day)))
            .drop("end_reason")
        )

    def read(self) -> DataFrame:
        """Return the consumer-facing history, with a version ID and the table's hashed key, if it has one."""
        commit = self.stored.latest()
        versions = self.stored.read(
            commit, _get_parts_by_kind(commit, OPEN, CLOSED, SUPERSEDED)
        )
        return versions.selectExpr(*self._consumer_columns(commit))

    def quarantine(self) -> DataFrame:
        """Return the raw rows with null or conflicting keys, including duplicates, with their ``load_date``."""
        commit = self.stored.latest()
        rows = self.stored.read(commit, _get_parts_by_kind(commit, QUARANTINE))
        return rows.withColumn(LOAD_DATE, col("valid_from")).drop(*VALIDITY_COLUMNS)

    def register(self) -> str:
        """Register the output of ``read`` as the SQL view ``snapshots.<table>_snapshot``."""
        commit = self.stored.latest()
        versions_sql = self.stored.as_sql(
            commit, _get_parts_by_kind(commit, OPEN, CLOSED, SUPERSEDED)
        )
        query = (
            f"select {', '.join(self._consumer_columns(commit))} from ({versions_sql})"
        )
        return self.lake.register_view(
            HISTORY_DATABASE, f"{self.table.name}_snapshot", query
        )

    def _erased_keys(self, commit: TableCommit) -> DataFrame:
        return self.stored.read(commit, [ERASED]).select(*self.table.key)

    def _without_erased(
        self, base: TableCommit, loads: DataFrame, table: SourceTable
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return the loads with the attributes of erased keys redacted, plus any rejected rows to quarantine."""
        if ERASED not in base.parts:
            return loads, []
        loads, rejected = redact_loads(loads, self._erased_keys(base), table)
        return loads, [rejected.withColumnRenamed(LOAD_DATE, "valid_from")]

    def _is_worth_sifting(
        self, base: TableCommit, load: DataFrame, table: SourceTable
    ) -> bool:
        """Return whether to prefilter the load to the keys that need merging.

        Skip small loads, bucketed tables (copied rows would lose their bucketing) and nested types (a hash
        doesn't capture the position of a null within a nested value).
        """
        is_bucketed = base.notes.get("buckets") == shuffle_partitions(self.lake.spark)
        has_nested_types = any("<" in data_type for data_type in table.columns.values())
        return (
            not is_bucketed
            and not has_nested_types
            and estimate_size_bytes(load) >= MIN_SIFTED_BYTES
        )

    def _add_open(self, staged_folder: str | None, versions: DataFrame) -> str:
        """Append ``versions`` to the staged folder of open versions, creating it if needed, and return the folder."""
        if staged_folder is None:
            return self.stored.stage(versions)
        (self.stored.folder / staged_folder).write(versions, mode="append")
        return staged_folder

    def _buckets_for(self, loads: DataFrame) -> BucketedStore | None:
        num_buckets = shuffle_partitions(self.lake.spark)
        is_within_limit = num_buckets <= int(
            self.lake.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        is_large_enough = estimate_size_bytes(loads) >= num_buckets * MIN_BUCKET_BYTES
        return (
            BucketedStore(self.lake, self.table.key, num_buckets)
            if is_within_limit and is_large_enough
            else None
        )

    def _open_by_key(self, commit: TableCommit, table: SourceTable) -> DataFrame:
        """Read the open versions for a key join, as a bucketed table if the buckets match the shuffle partitions."""
        folder = commit.parts[OPEN]
        num_buckets = commit.notes.get("buckets")
        if num_buckets == shuffle_partitions(self.lake.spark):
            return BucketedStore(self.lake, table.key, num_buckets).read(
                self.stored.folder / folder, _stored_ddl(table)
            )
        return self.stored.read_staged([folder], _stored_ddl(table))

    def _refuse_mass_deletion(self, staged: StagedMerge) -> None:
        closed_parts = [
            part
            for part in staged.parts.keys() - staged.base.parts
            if part.startswith((CLOSED, SUPERSEDED))
        ]
        threshold = self.options.max_deleted_share
        folders = [staged.parts[part] for part in closed_parts]
        if threshold is None or not folders or OPEN not in staged.base.parts:
            return
        deleted_count = (
            self.stored.read_staged(folders, _stored_ddl(staged.table))
            .filter("end_reason = 'deleted'")
            .count()
        )
        open_count = self.stored.read(staged.base, [OPEN]).count()
        if deleted_count > threshold * open_count:
            raise MassDeletionError(
                f"{self.table.name}: {deleted_count} of {open_count} keys are gone by {staged.days[-1]}"
            )

    def _consumer_columns(self, commit: TableCommit) -> list[str]:
        """Return the select expressions for the consumer-facing history.

        The hashed key and version ID are derived on read, as they would take more space than the rest of a sales line.
        """
        table = self.table
        return [
            *(
                [f"{hashed_key(table.key)} as {table.hashed_key}"]
                if table.hashed_key
                else []
            ),
            *map(quoted, commit.notes.get("columns", table.columns)),
            f"{version_id(table.key, table.columns)} as version_id",
            "valid_from",
            "valid_to",
        ]

    def _versions_after(self, commit: TableCommit, day: date) -> DataFrame:
        return self.stored.read(commit, _get_parts_valid_after(commit, day))

    def _table_for(self, extracts: DataFrame, base: TableCommit) -> SourceTable:
        table = (
            self.table.with_columns_of(extracts)
            if self.options.follow_source
            else self.table
        )
        incompatible_columns = [
            name
            for name, data_type in base.notes.get("columns", {}).items()
            if table.columns.get(name) != data_type
        ]
        if incompatible_columns:
            raise MissingColumnsError(
                f"{table.name} has lost or retyped the columns {', '.join(incompatible_columns)}"
            )
        return table

    def _write(
        self,
        base: TableCommit,
        versions: DataFrame,
        loads: DataFrame,
        rejected_dfs: Iterable[DataFrame],
        table: SourceTable,
        closed_by: date,
        received: date,
        buckets: BucketedStore | None = None,
    ) -> dict[str, str]:
        """Write open versions, closed versions and quarantined rows in one job. Only skewed keys need a second job.

        The quarantine receives the invalid rows of ``loads`` plus the previously rejected rows in ``rejected_dfs``.
        """
        raw_rows = loads.withColumnRenamed(LOAD_DATE, "valid_from")
        # Null-key rows are spread across all scan tasks, so rebalance them to avoid one small file per task.
        null_key_rows = raw_rows.filter(f"not {is_complete_key(table.key)}").hint(
            "rebalance", *(buckets.key if buckets else ())
        )
        quarantined = union_by_name([null_key_rows, *rejected_dfs]).withColumn(
            PARTITION_COLUMN, lit(QUARANTINE)
        )
        rows = union_by_name([_assign_parts(versions, table), quarantined])
        staged_folders = self.stored.stage_parts(
            rows, buckets.write if buckets else Folder.write
        )
        parts = _name_part_folders(staged_folders, base, closed_by, received)
        if SKEWED in staged_folders:
            skewed_keys = self.stored.read_staged(
                [staged_folders[SKEWED]], _stored_ddl(table)
            ).select(*table.key, "valid_from")
            parts[f"{QUARANTINE} {received} {SKEWED}"] = self.stored.stage(
                semi_join_keys(raw_rows, skewed_keys)
            )
        return parts


@contextmanager
def _split_merge_candidates(
    load: DataFrame, stored: DataFrame | None, table: SourceTable, day: date
) -> Iterator[tuple[DataFrame, DataFrame | None, DataFrame | None]]:
    """Yield the ``load`` rows to merge, the ``stored`` versions to merge, and the open versions of all other keys.

    If too many keys differ, fall back to a full merge and yield ``None`` as the third item.
    """
    observation = Observation()
    with materialized(find_keys_to_merge(load, stored, table, observation)) as keys:
        bloom_filter = build_bloom_filter_if_selective(
            keys, observation.get["found"], observation.get["compared"]
        )
        if bloom_filter is None:
            yield load, stored, None
            return
        with computed_once(
            bloom_filter.touched(
                load if stored is None else union_by_name([load, stored])
            )
        ) as candidates:
            incoming = candidates.filter(f"{LOAD_DATE} is not null").drop(
                *VALIDITY_COLUMNS
            )
            existing = (
                None
                if stored is None
                else candidates.filter(f"{LOAD_DATE} is null").drop(LOAD_DATE)
            )
            yield incoming, existing, _get_unchanged_versions(
                bloom_filter, stored, load, table, day
            )


def _get_unchanged_versions(
    bloom_filter: KeyBloomFilter,
    stored: DataFrame | None,
    load: DataFrame,
    table: SourceTable,
    day: date,
) -> DataFrame:
    """Return the open versions of keys that need no merge, from ``stored`` or else from their single row in ``load``."""
    if stored is not None:
        return bloom_filter.untouched(stored)
    return with_open_validity(bloom_filter.untouched(load).drop(LOAD_DATE), day)


def _assign_parts(versions: DataFrame, table: SourceTable) -> DataFrame:
    """Flatten versions and the rows of conflicting keys, and assign each row to its output partition."""
    partition_expr = f"case when _rival is not null then '{QUARANTINE}' when {ROW_STRUCT} is null then '{SKEWED}' else {STATE} end"
    return (
        versions.withColumn("_rival", explode_outer(CONFLICTS))
        .withColumns(
            {
                PARTITION_COLUMN: expr(partition_expr),
                ROW_STRUCT: coalesce(ROW_STRUCT, "_rival"),
            }
        )
        .selectExpr(*source_column_exprs(table), *VALIDITY_COLUMNS, PARTITION_COLUMN)
    )


def _name_part_folders(
    staged_folders: dict[str, str], base: TableCommit, closed_by: date, received: date
) -> dict[str, str]:
    """Map part names to staged folders.

    Closed and superseded part names include the commit number because a date can be merged more than once.
    """
    closed_names = {
        kind: f"{kind} {closed_by} {base.number + 1}" for kind in (CLOSED, SUPERSEDED)
    }
    part_names = {
        OPEN: OPEN,
        ERASED: ERASED,
        QUARANTINE: f"{QUARANTINE} {received}",
        **closed_names,
    }
    return {
        name: staged_folders[kind]
        for kind, name in part_names.items()
        if kind in staged_folders
    }


def _stored_ddl(table: SourceTable) -> str:
    return f"{table.ddl}, {VALIDITY_DDL}"


def _get_applied_load_dates(commit: TableCommit) -> list[date]:
    return [date.fromisoformat(day) for day in commit.notes.get("loads", [])]


def _is_load_applied(commit: TableCommit, day: date, copy_id: str | None) -> bool:
    copy_ids = {commit.notes.get("copies", {}).get(day.isoformat()), copy_id} - {None}
    return day.isoformat() in commit.notes.get("loads", []) and len(copy_ids) <= 1


def _get_parts_by_kind(commit: TableCommit, *kinds: str) -> list[str]:
    return [part for part in commit.parts if part.startswith(kinds)]


def _get_parts_valid_after(commit: TableCommit, day: date) -> list[str]:
    """Return the parts that may contain versions valid after ``day``.

    Closed parts are pruned by name, which includes their latest closing date.
    """
    return [
        part
        for part in _get_parts_by_kind(commit, OPEN, CLOSED)
        if part == OPEN or part.split()[1] > day.isoformat()
    ]


def _select_loads(
    extracts: DataFrame, table: SourceTable, days: Sequence[date]
) -> DataFrame:
    return table.declared(extracts, LOAD_DATE).filter(
        f"{LOAD_DATE} in ({', '.join(map(date_literal, days))})"
    )
