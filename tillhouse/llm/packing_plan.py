"""Build a sequence packing plan from a histogram of piece lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The planner enumerates patterns of a
few lengths that fill a sequence exactly, fits the pattern counts to the histogram with non-negative least squares,
rounds the counts, and packs the remaining pieces with best-fit decreasing. Plan size and planning time are bounded by
the capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Real documents are much shorter than a sequence, so three pieces per pattern would leave most of them unpacked.
MAX_PIECES_PER_PATTERN = 6
# There are trillions of six-piece patterns, so sample this many per combination of longest length and piece count.
PATTERNS_PER_LENGTH = 4
FITTING_STEPS = 400


class Placement(NamedTuple):
    """Assignment of pieces of one ``length``, from index ``first_piece``, to consecutive sequences at ``offset``."""

    length: int
    first_piece: int
    per_sequence: int
    first_sequence: int
    sequences: int
    offset: int


class Plan:
    """Packing plan with ``placements`` for every piece in a histogram indexed by length, from 0 to the capacity."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self.placements: list[Placement] = []
        self.sequences = 0
        self._pieces = histogram.tolist()
        self._left = histogram.tolist()
        patterns = enumerate_exact_patterns(histogram)
        self._repeat_patterns(patterns, fit_pattern_counts(patterns, histogram))
        self.sequences_from_patterns = self.sequences
        self._fit_the_rest()

    def _repeat_patterns(
        self, patterns: np.ndarray, pattern_counts: np.ndarray
    ) -> None:
        """Place pieces by pattern. Counts are rounded with remainders carried over, and capped by available pieces."""
        rounded = np.diff(np.rint(np.cumsum(pattern_counts)), prepend=0).astype(
            np.int64
        )
        for index in np.argsort(-pattern_counts * (rounded > 0), kind="stable")[
            : np.count_nonzero(rounded)
        ]:
            lengths = Counter(length for length in patterns[index].tolist() if length)
            repeats = min(
                int(rounded[index]),
                *(self._left[length] // count for length, count in lengths.items()),
            )
            if repeats:
                first_sequence, offset = self._open(repeats), 0
                for length, count in lengths.items():
                    self._place(length, count, first_sequence, repeats, offset)
                    offset += length * count

    def _fit_the_rest(self) -> None:
        """Pack remaining pieces with best-fit decreasing, treating identically filled adjacent sequences as one run."""
        runs: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        has_run = bytearray(self.capacity + 1)
        for length in range(self.capacity, 0, -1):
            while remaining := self._left[length]:
                free_space = has_run.find(True, length)
                if free_space < 0:
                    free_space = self.capacity
                    num_needed = -(-remaining // (self.capacity // length))
                    runs[free_space].append((self._open(num_needed), num_needed))
                first_sequence, num_available = runs[free_space].pop()
                per_sequence = min(free_space // length, remaining)
                num_used = min(num_available, remaining // per_sequence)
                self._place(
                    length,
                    per_sequence,
                    first_sequence,
                    num_used,
                    self.capacity - free_space,
                )
                if num_used < num_available:
                    runs[free_space].append(
                        (first_sequence + num_used, num_available - num_used)
                    )
                runs[free_space - per_sequence * length].append(
                    (first_sequence, num_used)
                )
                has_run[free_space], has_run[free_space - per_sequence * length] = (
                    bool(runs[free_space]),
                    True,
                )

    def _open(self, num_sequences: int) -> int:
        self.sequences += num_sequences
        return self.sequences - num_sequences

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        num_sequences: int,
        offset: int,
    ) -> None:
        first_piece = self._pieces[length] - self._left[length]
        self.placements.append(
            Placement(
                length, first_piece, per_sequence, first_sequence, num_sequences, offset
            )
        )
        self._left[length] -= per_sequence * num_sequences


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return patterns of observed lengths that sum to the capacity, as zero-padded rows with the longest first.

    Patterns of one or two pieces are enumerated exhaustively. In longer patterns, each length after the first is
    sampled from the feasible lengths, weighted by the histogram, and the last one fills the remaining space.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    observed_lengths = np.flatnonzero(histogram[1:]) + 1
    cumulative_counts = np.cumsum(histogram)
    exact_patterns = []
    for num_pieces in range(1, MAX_PIECES_PER_PATTERN + 1):
        patterns = np.zeros(
            (len(observed_lengths) * PATTERNS_PER_LENGTH, MAX_PIECES_PER_PATTERN),
            np.int64,
        )
        patterns[:, 0] = observed_lengths.repeat(PATTERNS_PER_LENGTH)
        for pos in range(1, num_pieces):
            free_space = np.maximum(capacity - patterns.sum(axis=1), 1)
            min_length = -(-free_space // (num_pieces - pos))
            max_length = np.minimum(patterns[:, pos - 1], free_space)
            low = cumulative_counts[min_length - 1]
            high = cumulative_counts[max_length]
            patterns, low, high = (
                patterns[low < high],
                low[low < high],
                high[low < high],
            )
            patterns[:, pos] = np.searchsorted(
                cumulative_counts, rng.integers(low, high), "right"
            )
        exact_patterns.append(patterns[patterns.sum(axis=1) == capacity])
    return np.unique(np.vstack(exact_patterns), axis=0)


def fit_pattern_counts(patterns: np.ndarray, histogram: Sequence[int]) -> np.ndarray:
    """Fit non-negative pattern counts that minimize the weighted squared error between used and available pieces.

    Uses accelerated projected gradient descent, since the matrix is too sparse for an active-set solver to be
    efficient. Each pattern's step size is the inverse of its row sum in the Hessian, which prevents overshooting.
    """
    weights = np.arange(len(histogram)) / np.sqrt(np.maximum(histogram, 1))
    columns = np.ascontiguousarray(patterns.T)

    def count_pieces(counts: np.ndarray) -> np.ndarray:
        return sum(np.bincount(lengths, counts, len(weights)) for lengths in columns)

    def weighted_sum(per_length: np.ndarray) -> np.ndarray:
        return (weights * per_length)[columns].sum(axis=0)

    step_sizes = 1 / weighted_sum(count_pieces(np.ones(len(patterns))))
    counts = lookahead = np.zeros(len(patterns))
    for step in range(FITTING_STEPS):
        prev, counts = counts, np.maximum(
            lookahead - step_sizes * weighted_sum(count_pieces(lookahead) - histogram),
            0,
        )
        lookahead = counts + step / (step + 3) * (counts - prev)
    return counts
