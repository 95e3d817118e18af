"""Column churn metrics that show what drives history growth, to help decide which columns to track."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql import quoted_names, named_columns, quoted, text_literal
from tillhouse.inputs import open_tables
from tillhouse.session import run_in_parallel
from tillhouse.storage.frames import union_with_table_name
from tillhouse.tables import GROWING_TABLES, TABLES, SourceTable


def column_churn(versions: DataFrame, table: SourceTable) -> DataFrame:
    """Count the changes between contiguous versions for each tracked column that has changed at least once.

    ``sole_changes`` counts versions that wouldn't exist if the column weren't tracked. ``filled`` and
    ``cleared`` count changes from and to null. ``cosmetic`` counts changes only to case or surrounding spaces.
    """
    tracked_columns = table.tracked or table.attributes
    # Window partitions stay small because a key has at most one version per load.
    key_window = f"over (partition by {quoted_names(table.key)} order by valid_from)"
    transitions = (
        versions.selectExpr(
            *table.key,
            "valid_from",
            "valid_to",
            f"struct({quoted_names(tracked_columns)}) as new",
        )
        .selectExpr(
            "new",
            f"if(lag(valid_to) {key_window} = valid_from, lag(new) {key_window}, null) as old",
        )
        .filter("old is not null")
    )
    changes = transitions.selectExpr(
        f"array_compact(array({', '.join(map(_column_change_expr, tracked_columns))})) as changes"
    )
    return (
        changes.selectExpr("size(changes) = 1 as is_alone", "inline(changes)")
        .groupBy("column_name")
        .agg(
            *named_columns(
                changes="count(*)",
                sole_changes="count_if(is_alone)",
                filled="count_if(was is null)",
                cleared="count_if(became is null)",
                cosmetic="count_if(lower(trim(was)) = lower(trim(became)))",
            )
        )
    )


def _column_change_expr(column: str) -> str:
    old = f"old.{quoted(column)}"
    new = f"new.{quoted(column)}"
    change_struct = f"struct({text_literal(column)} as column_name, string({old}) as was, string({new}) as became)"
    return f"if({old} <=> {new}, null, {change_struct})"


def history_column_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the versions opened by each tracked column of the four growing tables, by type of change."""
    source = open_tables(spark, source_dir)
    churn_dfs = run_in_parallel(
        spark,
        lambda name: column_churn(source.versions(name), TABLES[name]),
        GROWING_TABLES,
    )
    return union_with_table_name(dict(zip(GROWING_TABLES, churn_dfs, strict=True)))
