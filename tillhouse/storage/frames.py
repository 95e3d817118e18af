"""Helpers for creating, reading, unioning and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.functions.sql import quoted


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a run log, via Arrow so that reading it starts no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_folders(spark: SparkSession, paths: Sequence[str], ddl: str) -> DataFrame:
    """Read zero or more Parquet folders. Columns missing from older files are read as null."""
    return (
        spark.read.schema(ddl).parquet(*paths)
        if paths
        else create_small_df(spark, [], ddl)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table DataFrames, adding ``table_name`` as the first column."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def content_digest(df: DataFrame) -> Column:
    """Build an aggregate of the row count and an order-independent checksum, without shuffling the rows.

    Spark's hash skips nulls and rejects maps, so each value is hashed with a null flag and maps are cast to strings.
    """
    column_exprs = (
        f"string({quoted(name)})" if "map<" in dtype else quoted(name)
        for name, dtype in df.dtypes
    )
    hash_args = ", ".join(f"isnull({expr}), {expr}" for expr in column_exprs)
    return F.expr(
        f"struct(count(*) as row_count, sum(cast(xxhash64({hash_args}) as decimal(28,0))) as checksum)"
    )


def has_same_rows(
    left: DataFrame,
    right: DataFrame,
    right_count: int | None = None,
    count_first: bool = True,
) -> bool:
    """Return whether two DataFrames have the same schema and, by digest, the same rows including duplicates.

    Row counts are compared first, which reads no column values. Pass ``right_count``, if known, to skip that scan.
    The digests also include the row counts, so disable ``count_first`` when the rows are expected to match.
    """
    if left.dtypes != right.dtypes:
        return False
    if count_first and left.count() != (
        right.count() if right_count is None else right_count
    ):
        return False
    left_digest, right_digest = union_by_name(
        df.select(content_digest(df).alias("digest")) for df in (left, right)
    ).collect()
    return left_digest == right_digest
