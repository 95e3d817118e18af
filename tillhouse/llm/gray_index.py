"""A hierarchical index of 64-bit fingerprints in Gray code order, used within each task of a Hamming self-join.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray code order tend to share many bits. Bits common to all fingerprints in a subtree are stored once,
at the highest node where they are common. A search accumulates the Hamming distance as it descends, and prunes a
subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
# Limit the (fingerprint, node) pairs compared per step to bound the memory used by a search.
VISITS_PER_STEP = 1 << 16


class Level(NamedTuple):
    """One tree level: the bits fixed at each node (``mask``) and their values (``pattern``)."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A Hamming distance index that only pairs fingerprints matching on every bit of the ``required`` mask."""

    def __init__(self, fingerprints: np.ndarray, required: int = 0):
        self.required = np.uint64(required)
        self.fingerprints = fingerprints[
            np.lexsort(
                (gray_rank(fingerprints), gray_rank(fingerprints & self.required))
            )
        ]
        self.levels: list[Level] = []
        ones = self.fingerprints
        zeros = ~self.fingerprints
        while len(ones) > 1:
            starts = np.arange(0, len(ones), FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(ones, starts)
            shared_zeros = np.bitwise_and.reduceat(zeros, starts)
            mask = (ones | zeros) & ~(shared_ones | shared_zeros).repeat(FAN_OUT)[
                : len(ones)
            ]
            self.levels.append(Level(mask, ones & mask))
            ones, zeros = shared_ones, shared_zeros
        self.levels.append(Level(ones | zeros, ones))

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair within ``max_distance`` once, as batches of (higher, lower) indices into ``fingerprints``."""
        queries = np.arange(len(self.fingerprints))
        stack = [
            (
                len(self.levels) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, queries, nodes, distances = stack.pop()
            level = self.levels[height]
            diff_bits = (
                self.fingerprints[queries] & level.mask[nodes]
            ) ^ level.pattern[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            is_candidate = (distances <= max_distance) & (
                diff_bits & self.required == 0
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield queries[nodes < queries], nodes[nodes < queries]
                continue
            children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
            pair_idx, child_idx = np.nonzero(
                children * FAN_OUT ** (height - 1) < queries[:, None]
            )
            for start in range(0, len(pair_idx), VISITS_PER_STEP):
                rows = pair_idx[start : start + VISITS_PER_STEP]
                cols = child_idx[start : start + VISITS_PER_STEP]
                stack.append(
                    (height - 1, queries[rows], children[rows, cols], distances[rows])
                )

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an edge from each non-root fingerprint to the root of its connected component of near pairs."""
        roots = np.arange(len(self.fingerprints))
        for higher_idx, lower_idx in self.near_pairs(max_distance):
            roots = _union_sets(roots, higher_idx, lower_idx)
        has_parent = roots != np.arange(len(roots))
        return self.fingerprints[has_parent], self.fingerprints[roots[has_parent]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets joined by each edge, compressing paths so that every member points to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
