"""Group a text's sliding windows into segments so that identical windows get the same key at any position.

A window is ``length`` consecutive bytes. Its anchor is the substring of ``length - slack`` bytes with the minimum
rolling hash, the leftmost on ties (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The anchor depends only on the
window's content, so identical windows have the same anchor at the same offset. Consecutive windows that share an
anchor form a segment: the anchor plus at most ``slack`` bytes on either side.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Process long texts in chunks so that the intermediate arrays fit in the CPU cache.
WINDOWS_PER_SWEEP = 1 << 16
HASH_MULTIPLIER = 0x9E3779B1


class Segments(NamedTuple):
    """Per-segment arrays: ``text`` index, first window's ``start``, count of ``windows``, anchor offset (``lead``)."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray


def split_into_segments(texts: Sequence[bytes], length: int, slack: int) -> Segments:
    """Split the texts into segments so that every window belongs to exactly one segment."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts], np.int64)
    offsets = np.cumsum(sizes) - sizes
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    chunk_results = [np.empty((2, 0), np.int64)]
    last_anchor = -1
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_PER_SWEEP):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + WINDOWS_PER_SWEEP + length - 1],
            length - slack,
        )
        anchors = chunk_start + _sliding_argmin(hashes, slack + 1)
        anchor_changed = np.diff(anchors, prepend=last_anchor) != 0
        boundaries = np.flatnonzero(
            anchor_changed | is_text_start[chunk_start : chunk_start + len(anchors)]
        )
        chunk_results.append(np.array([chunk_start + boundaries, anchors[boundaries]]))
        last_anchor = anchors[-1]
    starts, anchors = np.hstack(chunk_results)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(
        np.diff(starts, append=len(data)),
        (offsets + sizes)[text_idx] - length + 1 - starts,
    )
    return Segments(
        *(
            field[counts > 0]
            for field in (
                text_idx,
                starts - offsets[text_idx],
                counts,
                anchors - starts,
            )
        )
    )


def _rolling_hashes(data: np.ndarray, span: int) -> np.ndarray:
    """Hash every ``span`` consecutive bytes by repeatedly combining the hashes of two shorter spans."""
    hashes, covered = data.astype(np.uint32), 1
    while covered < span:
        step = min(covered, span - covered)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
            HASH_MULTIPLIER + 2 * covered
        ) + hashes[step:]
        covered += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in every window of ``span`` hashes."""
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & (2**31 - 1)
