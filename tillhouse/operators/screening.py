"""Deduplicate the rows of a load and split them into accepted and rejected rows.

Exact duplicates count once. A key is rejected if any key column is null or if its rows differ in any column.
Null equals null, NaN equals NaN and strings are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.keys import is_complete_key
from tillhouse.functions.sql import quoted_names, named_columns, quoted
from tillhouse.operators.joins import skew_aware_join

ROW_STRUCT = "_row"
CONFLICTS = "_rivals"


def collapse_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per non-null key, with the other columns in ``ROW_STRUCT``, which is null if its rows conflict.

    A key's rows are identical if and only if their min equals their max. Both are partially aggregated before
    the shuffle, so even a heavily skewed key costs no more than any other. A typical conflict has exactly
    two rows, which are returned in the ``CONFLICTS`` array. That array is null for every other key.
    """
    non_key_columns = quoted_names(column for column in df.columns if column not in key)
    packed_df = df.filter(is_complete_key(key)).selectExpr(
        *map(quoted, key), f"struct({non_key_columns}) as {ROW_STRUCT}"
    )
    min_row = f"min({ROW_STRUCT})"
    max_row = f"max({ROW_STRUCT})"
    agg_exprs = {
        ROW_STRUCT: f"if(count(*) = 1 or {min_row} = {max_row}, {min_row}, null)",
        CONFLICTS: f"if(count(*) = 2 and {min_row} <> {max_row}, array({min_row}, {max_row}), null)",
    }
    return packed_df.groupBy(*key).agg(*named_columns(**agg_exprs))


def get_accepted_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return deduplicated rows, excluding those with a null or conflicting key."""
    accepted_df = collapse_by_key(df, key).filter(f"{ROW_STRUCT} is not null")
    return accepted_df.selectExpr(
        *(
            quoted(column) if column in key else f"{ROW_STRUCT}.{quoted(column)}"
            for column in df.columns
        )
    )


def get_rejected_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return every row with a null or conflicting key, including duplicates."""
    conflicting_keys = (
        collapse_by_key(df, key).filter(f"{ROW_STRUCT} is null").select(*key)
    )
    return semi_join_keys(df, conflicting_keys).unionByName(
        df.filter(f"not {is_complete_key(key)}")
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Null-safe semi join ``df`` on all columns of ``keys_df``, preserving duplicates."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``, the complement of ``semi_join_keys``."""
    return _filter_by_keys(df, keys_df, "left_anti")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join, salting hot keys by input partition ID because no column distinguishes duplicate rows."""
    key_struct = f"struct({quoted_names(keys_df.columns)}) as _key"
    keyed_df = df.selectExpr("*", key_struct, "spark_partition_id() as _origin")
    filtered_df = skew_aware_join(
        keyed_df,
        keys_df.selectExpr(key_struct),
        "_key",
        ["_origin"],
        how,
        census=df.selectExpr(key_struct),
    )
    return filtered_df.drop("_key", "_origin")
