"""Exact top-k search using no-random-access (NRA) aggregation of sorted lists.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Each block of candidates is indexed
as sorted lists that are only read sequentially. The top results from each block are then merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit, rint, transform

from tillhouse.llm.vectors import (
    VectorBlock,
    Matches,
    Searcher,
    filter_finite_vectors,
    deduplicate_queries,
    search_in_blocks,
)

# Integers below this are exactly representable as doubles, which are much faster to multiply.
MAX_EXACT_DOUBLE = 2.0**52
# The inner product of two vectors fits in 64 bits if both squared norms are below this.
MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)


def highest_scores(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` by integer inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Each component x is quantized to floor(``scale`` * x), and shorter vectors are zero-padded. Ties go to the smaller
    id. Candidates with the query's own id are excluded, and if fewer than ``k`` remain, all are returned. Duplicate
    candidates are kept, while queries are deduplicated.

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the quantized vector's
    squared norm would overflow 64 bits. Extra columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def quantize(df: DataFrame) -> DataFrame:
        scaled = transform("embedding", lambda x: x * scale)
        floored = transform(scaled, lambda x: rint(x) - (rint(x) > x).cast("double"))
        return df.select(
            "vec_id", floored.alias("embedding"), lit(0).alias("cell")
        ).filter(
            aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
            < MAX_SQUARED_NORM
        )

    def build_searcher(block: VectorBlock) -> Searcher:
        return partial(SortedListIndex(block).best, k=k)

    quantized_queries = quantize(deduplicate_queries(filter_finite_vectors(queries)))
    quantized_candidates = quantize(filter_finite_vectors(candidates))
    return search_in_blocks(
        quantized_queries, quantized_candidates, build_searcher, k, "long", block_rows
    ).drop("cell")


class SortedListIndex:
    """An index of quantized candidates with two descending lists per dimension: by value and by negated value.

    A query weights the first list of a dimension if its component is positive, and the second otherwise. All weights
    are therefore non-negative, and a list's unread values are bounded by the value at its cursor and its last value.
    """

    def __init__(self, block: VectorBlock):
        self.block = block
        signed_values = np.hstack([block.vectors, -block.vectors]).T.astype(np.int64)
        self.holders = np.argsort(-signed_values, axis=1, kind="stable")
        self.values = np.take_along_axis(signed_values, self.holders, axis=1)

    def best(self, queries: VectorBlock, k: int) -> Matches:
        """Select each query's top ``k`` candidates by their score bounds, then compute exact scores only for those."""
        top_k, _ = self.winners(queries, k)
        query_idx, top_k_idx = np.nonzero(self.block.ids[top_k] != queries.ids[:, None])
        candidate_idx = top_k[query_idx, top_k_idx]
        products = queries.vectors[query_idx].astype(np.int64) * self.block.vectors[
            candidate_idx
        ].astype(np.int64)
        return Matches(query_idx, candidate_idx, products.sum(axis=1))

    def winners(self, queries: VectorBlock, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unordered indices of each query's top ``k`` candidates, and the scan depth it reached."""
        size = len(self.block.ids)
        k = min(k, size)
        weights = np.maximum(np.hstack([queries.vectors, -queries.vectors]), 0)
        score_limit = (
            2 * (int((weights @ np.abs(self.values).max(axis=1)).max()) + 1) * size
        )
        dtype = np.float64 if score_limit < MAX_EXACT_DOUBLE else object
        # Scale the bounds by ``size`` and add a per-candidate tiebreaker so that no two candidates tie.
        weights = (weights.astype(np.int64) * size).astype(dtype)
        tiebreaker = np.arange(size)[::-1].astype(dtype)
        is_self_match = queries.ids[:, None] == self.block.ids

        top_k = np.zeros((len(weights), k), np.int64)
        depths = np.zeros(len(weights), np.int64)
        active = np.arange(len(weights))
        for depth, min_values, max_values in self._read(dtype):
            lower = weights[active] @ min_values + tiebreaker
            upper = weights[active] @ max_values + tiebreaker
            lower[is_self_match[active]] = upper[is_self_match[active]] = -score_limit
            current_top_k = np.argpartition(lower, size - k, axis=1)[:, size - k :]
            np.put_along_axis(upper, current_top_k, -score_limit, axis=1)
            is_done = upper.max(axis=1) <= np.take_along_axis(
                lower, current_top_k, axis=1
            ).min(axis=1)
            top_k[active[is_done]], depths[active[is_done]] = (
                current_top_k[is_done],
                depth,
            )
            if not len(active := active[~is_done]):
                break
        return top_k, depths

    def _read(self, dtype: type) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Scan half of the remaining entries at a time, yielding the depth and value bounds per list and candidate."""
        values = self.values.astype(dtype)
        size = values.shape[1]
        min_values = np.repeat(values[:, -1:], size, axis=1)
        depth = 0
        while depth < size:
            start = depth
            depth = min(size, depth + max((size - depth) // 2, size // 32, 1))
            np.put_along_axis(
                min_values, self.holders[:, start:depth], values[:, start:depth], axis=1
            )
            yield depth, min_values, np.maximum(
                min_values, values[:, depth - 1 : depth]
            )
