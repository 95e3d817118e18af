"""Approximate nearest neighbour search by inner product, using partitions learned from a neighbour graph.

A router is fitted on a bounded sample. It assigns every vector to its most probable partition and routes each query
to several of its most probable partitions, where candidates are ranked by exact inner product.
"""

from __future__ import annotations

import logging
from functools import partial
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count_distinct, explode, struct

from tillhouse.llm.learning import bounded_sample
from tillhouse.llm.router import Router, fit_router
from tillhouse.llm.vectors import (
    VectorBlock,
    Matches,
    as_blocks,
    as_matrix,
    filter_finite_vectors,
    deduplicate_queries,
    search_in_blocks,
)
from tillhouse.llm.workers import ship_library
from tillhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

MIN_PARTITIONS = 16
SAMPLE_ROWS_PER_PARTITION = 32


class PartitionIndex(NamedTuple):
    """A ``router`` and the indexed ``vectors``, with each vector's partition in the ``cell`` column."""

    router: Router
    vectors: DataFrame
    block_rows: int = 4096

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its ``probes`` most probable partitions."""
        return self._search(
            deduplicate_queries(_filter_valid_vectors(queries)), k, probes
        ).drop("cell")

    def recall_by_probes(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Estimate recall for 1, 2, ... probes against a brute-force search of up to ``max_queries`` queries."""
        sample = materialize(
            deduplicate_queries(
                bounded_sample(
                    _filter_valid_vectors(queries), max_queries, col("vec_id")
                )
            )
        )
        ground_truth = (
            self._search(sample, k, self.router.partitions)
            .select("query_id", "cell")
            .toArrow()
        )
        if not len(ground_truth):
            return np.ones(self.router.partitions)
        query_table = sample.toArrow().sort_by("vec_id")
        routes = self.router.likeliest(
            as_matrix(query_table["embedding"], self.router.width),
            self.router.partitions,
        )
        query_idx = np.searchsorted(
            query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_ranks = np.argsort(routes, axis=1)[
            query_idx, ground_truth["cell"].to_numpy()
        ]
        return np.cumsum(
            np.bincount(probe_ranks, minlength=self.router.partitions)
        ) / len(ground_truth)

    def _search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        routed_queries = materialize(_route_to_partitions(queries, self.router, probes))
        query_probes = routed_queries.select(
            "vec_id", "embedding", explode("cells").alias("cell")
        )
        return search_in_blocks(
            query_probes,
            self.vectors,
            lambda block: partial(_rerank, block, k),
            k,
            "double",
            self.block_rows,
        )


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_rows: int = 8192
) -> PartitionIndex:
    """Index all valid vectors, fitting the router on at most ``sample_rows`` of them.

    By default the partition count grows with the square root of the row count, capped so that the sample has enough
    training rows per partition.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    (sample,) = as_blocks(
        bounded_sample(
            valid_vectors, sample_rows, struct("vec_id", "embedding")
        ).toArrow()
    )
    if partitions is None:
        partitions = min(
            max(isqrt(vectors.count()) // 8, MIN_PARTITIONS),
            sample_rows // SAMPLE_ROWS_PER_PARTITION,
        )
    router = fit_router(np.unique(sample.vectors, axis=0), partitions)
    assignments = _route_to_partitions(valid_vectors, router, 1).selectExpr(
        "vec_id", "embedding", "cells[0] as cell"
    )
    return PartitionIndex(router, materialize(assignments))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    **indexing,
) -> DataFrame:
    """Find the approximate top ``k`` candidates by inner product for each query.

    The result has the columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The probe count is the smallest at which a sample of the queries reaches ``recall`` against brute force. Scores are
    exact, summed in double precision in component order, and ties go to the smaller id. Shorter vectors are
    zero-padded. Candidates with the query's own id are excluded. A query always probes enough partitions to return
    ``k`` results, or all candidates if there are fewer. Queries are deduplicated; candidates are not.

    Rows are skipped if the id is null, or the vector is null, all zeros or has a null or non-finite component. Extra
    columns are ignored, and the result is empty if either input is. ``indexing`` is passed to ``build_index``.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    index = build_index(candidates, **indexing)
    recall_curve = index.recall_by_probes(queries, k)
    probes = max(
        int(np.argmax(recall_curve >= recall)) + 1, _min_probes_for_k(index, k)
    )
    log.info(
        "%d of %d partitions give a recall of %.3f",
        probes,
        len(recall_curve),
        recall_curve[probes - 1],
    )
    return index.search(queries, k, probes)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter("exists(embedding, x -> x != 0)")


def _route_to_partitions(df: DataFrame, router: Router, count: int) -> DataFrame:
    """Add a ``cells`` column with each row's ``count`` most probable partitions."""
    ship_library(df.sparkSession)

    @arrow_udf("array<int>")
    def predict_partitions(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(router.likeliest(as_matrix(embeddings, router.width), count)),
            pa.list_(pa.int32()),
        )

    return df.withColumn("cells", predict_partitions("embedding"))


def _min_probes_for_k(index: PartitionIndex, k: int) -> int:
    """Return the probe count at which even the smallest partitions together hold ``k`` ids besides the query's own."""
    sizes = dict(index.vectors.groupBy("cell").agg(count_distinct("vec_id")).collect())
    candidate_counts = sorted(
        max(sizes.get(cell, 0) - 1, 0) for cell in range(index.router.partitions)
    )
    return min(
        int(np.searchsorted(np.cumsum(candidate_counts), k)) + 1,
        index.router.partitions,
    )


def _rerank(candidates: VectorBlock, k: int, queries: VectorBlock) -> Matches:
    """Return each query's top ``k`` candidates within a block.

    Rounding error in a matrix product varies by row, which would rank duplicate vectors arbitrarily. The product is
    only used to build a shortlist, with a tolerance for that error. The shortlist is then rescored with a fixed
    summation order.
    """
    dim = queries.vectors.shape[1]
    eligible = queries.ids[:, None] != candidates.ids
    approx_scores = np.where(eligible, queries.vectors @ candidates.vectors.T, -np.inf)
    tolerance = (
        4
        * dim
        * np.finfo(float).eps
        * (np.abs(queries.vectors) @ np.abs(candidates.vectors).max(axis=0))
    )
    effective_k = min(k, len(candidates.ids))
    threshold = (
        np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, candidate_idx = np.nonzero(
        eligible & ~(approx_scores < threshold[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(
        queries.vectors.T, candidates.vectors.T, strict=True
    ):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    order = np.lexsort((candidate_idx, -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return Matches(query_idx[top_k], candidate_idx[top_k], scores[top_k])
