"""Shared vector search utilities. Vectors are rows with an integer ``vec_id`` and an array ``embedding``.

A search compares blocks of queries with blocks of candidates. Both are hash-partitioned by id, so duplicate vectors
are distributed evenly, task memory is bounded by the block sizes, and neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.workers import ship_library

QUERIES_PER_CALL = 256


class VectorBlock(NamedTuple):
    """Ascending ``ids`` and their ``vectors``, one per row."""

    ids: np.ndarray
    vectors: np.ndarray


class Matches(NamedTuple):
    """Paired indices into a query block and a candidate block, with a score for each pair."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray


Searcher = Callable[[VectorBlock], Matches]


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Cast embeddings to doubles and keep rows with an id and a vector free of null, NaN or infinite components."""
    return df.selectExpr(
        "bigint(vec_id) as vec_id", "cast(embedding as array<double>) as embedding"
    ).where(
        "vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by ``vec_id``, keeping the lexicographically largest embedding."""
    return queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a matrix with one row per vector, zero-padded or truncated to ``dim`` columns."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dim]


def as_blocks(*tables: pa.Table) -> list[VectorBlock]:
    """Convert Arrow tables to vector blocks with a common dimension."""
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 1
        for table in tables
    )
    sorted_tables = [table.sort_by("vec_id") for table in tables]
    return [
        VectorBlock(table["vec_id"].to_numpy(), as_matrix(table["embedding"], dim))
        for table in sorted_tables
    ]


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    build_searcher: Callable[[VectorBlock], Searcher],
    k: int,
    score_type: str,
    block_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches from the cells it probes, breaking ties by the smaller id.

    Both inputs need a ``cell`` column and are read twice. Cell sizes are collected to the driver, so the number of
    cells must be small. Each cell, however large, is split into blocks of about ``block_rows`` rows. ``build_searcher``
    takes a candidate block and creates a searcher that returns at most ``k`` matches per query.
    """
    ship_library(queries.sparkSession)
    schema = StructType.fromDDL(
        f"query_id long, vec_id long, score {score_type}, cell int"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_block_pair(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not (len(query_table) and len(candidate_table)):
            return arrow_schema.empty_table()
        query_block, candidate_block = as_blocks(query_table, candidate_table)
        search = build_searcher(candidate_block)
        cell = candidate_table["cell"][0]
        results = []
        for start in range(0, len(query_block.ids), QUERIES_PER_CALL):
            batch = VectorBlock(
                *(array[start : start + QUERIES_PER_CALL] for array in query_block)
            )
            query_indices, candidate_indices, scores = search(batch)
            columns = [
                batch.ids[query_indices],
                candidate_block.ids[candidate_indices],
                scores,
                pa.repeat(cell, len(scores)),
            ]
            results.append(pa.table(columns, schema=arrow_schema))
        return pa.concat_tables(results)

    block_counts = {
        "query_block": _block_count_for_cell(queries, block_rows),
        "block": _block_count_for_cell(candidates, block_rows),
    }

    def group_by_block_pair(df: DataFrame, hash_column: str, replica_column: str):
        return df.select(
            "cell",
            "vec_id",
            "embedding",
            pmod(F.hash("vec_id"), block_counts[hash_column]).alias(hash_column),
            explode(sequence(lit(0), block_counts[replica_column] - 1)).alias(
                replica_column
            ),
        ).groupBy("cell", *block_counts)

    cogrouped = group_by_block_pair(queries, "query_block", "block").cogroup(
        group_by_block_pair(candidates, "block", "query_block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = cogrouped.applyInArrow(search_block_pair, schema).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "cell"
    )


def _block_count_for_cell(df: DataFrame, block_rows: int) -> Column:
    cell_sizes = dict(df.groupBy("cell").count().collect())
    block_counts = [
        -(-cell_sizes.get(cell, 1) // block_rows)
        for cell in range(max(cell_sizes, default=0) + 1)
    ]
    return coalesce(get(lit(block_counts), col("cell")), lit(1))
