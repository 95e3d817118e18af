"""Detect null, duplicate and conflicting keys, including composite keys, before a load is merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.keys import is_complete_key, key_text
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_all_raw_loads
from tillhouse.operators.screening import get_rejected_rows, semi_join_keys
from tillhouse.session import run_in_parallel
from tillhouse.storage.files import Folder
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize, create_scratch_folder
from tillhouse.storage.versioned import VersionedTable
from tillhouse.tables import LOAD_DATE, TABLES, SourceTable


def validate_keys(
    extracts: DataFrame, table: SourceTable, quarantine: VersionedTable
) -> DataFrame:
    """Report a table's key violations per load, and quarantine rows with null or conflicting keys.

    Only the key columns are shuffled for the whole table. Full rows are compared only for duplicate or null keys.
    """
    df = table.declared(extracts, LOAD_DATE)
    key = [*table.key, LOAD_DATE]
    has_complete_key = is_complete_key(table.key)
    flagged_keys = materialize(
        df.groupBy(*key)
        .count()
        .filter(f"count > 1 or not {has_complete_key}")
        .drop("count")
    )
    flagged_df = materialize(semi_join_keys(df, flagged_keys))
    quarantine.replace(get_rejected_rows(flagged_df, key))

    row_counts = flagged_df.groupBy(*df.columns).count()
    violations = row_counts.groupBy(
        LOAD_DATE,
        *named_columns(
            **{
                column: f"if({has_complete_key}, {column}, null)"
                for column in table.key
            }
        ),
    ).agg(*named_columns(row_count="sum(count)", distinct_rows="count(*)"))
    return violations.selectExpr(
        f"'{table.name}' as table_name",
        LOAD_DATE,
        f"{key_text(table.key)} as key_text",
        f"if({has_complete_key}, if(distinct_rows = 1, 'repeat', 'conflict'), 'null_key') as problem",
        "row_count",
        "distinct_rows",
    )


def validate_all_keys(
    extracts: Mapping[str, DataFrame], quarantine: Folder
) -> DataFrame:
    """Validate the keys of several tables, each with its own quarantine under the given folder."""

    def validate_table(name: str) -> DataFrame:
        return validate_keys(
            extracts[name], TABLES[name], VersionedTable(quarantine / name)
        )

    return union_by_name(run_in_parallel(quarantine.spark, validate_table, extracts))


def snapshot_key_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the duplicate, conflicting and null keys in every load, without modifying any history table."""
    return validate_all_keys(
        read_all_raw_loads(spark, source_dir),
        create_scratch_folder(spark, "quarantine"),
    )
