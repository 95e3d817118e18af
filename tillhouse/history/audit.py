"""Integrity checks and growth metrics for the SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.history.snapshots import catch_up
from tillhouse.history.store import History
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.frames import union_with_table_name
from tillhouse.storage.lake import Lake
from tillhouse.tables import GROWING_TABLES

OPEN_END_SENTINEL = 2**31 - 1


def audit_versions(versions: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row of integrity metrics for a history table.

    A version counts as broken if it overlaps another version of the same key or has ``valid_to <= valid_from``.
    """
    intervals = versions.selectExpr(
        *key_columns,
        "unix_date(valid_from) as starts",
        f"coalesce(unix_date(valid_to), {OPEN_END_SENTINEL}) as ends",
    )
    window_spec = f"partition by {quoted_names(key_columns)} order by starts, ends"
    max_prior_end = f"max(ends) over ({window_spec} rows between unbounded preceding and 1 preceding)"
    version_checks = intervals.select(
        *named_columns(
            number=f"row_number() over ({window_spec})",
            is_open=f"ends = {OPEN_END_SENTINEL}",
            follows_open=f"{max_prior_end} <=> {OPEN_END_SENTINEL}",
            gap=f"bigint(starts) - lag(ends) over ({window_spec})",
            is_broken=f"ends <= starts or {max_prior_end} > starts or lead(starts) over ({window_spec}) < ends",
        )
    )
    return version_checks.agg(
        *named_columns(
            key_count="count_if(number = 1)",
            total_versions="count(*)",
            open_versions="count_if(is_open)",
            deleted_keys="count_if(number = 1) - count_if(is_open and not follows_open)",
            gap_count="count_if(gap > 0)",
            gap_days="coalesce(sum(gap) filter (where gap > 0), 0)",
            max_versions="coalesce(max(number), 0L)",
            broken_versions="count_if(is_broken)",
        )
    )


def audit(histories: Iterable[History]) -> DataFrame:
    return union_with_table_name(
        {
            history.table.name: audit_versions(history.versions(), history.table.key)
            for history in histories
        }
    )


def history_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the histories of the four growing tables and count their keys, versions, gaps and broken versions.

    A gap is the period between a key's deletion and its reappearance. A valid history has no broken versions.
    """
    return audit(
        catch_up(Extracts(spark, source_dir), Lake.temporary(spark), GROWING_TABLES)
    )
