"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur more than once in a corpus.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A corpus-wide suffix array is too
large for one task, so windows are partitioned by anchor (see ``anchors``). Identical windows share an anchor and are
adjacent in that anchor's suffix array.

Raw bytes are shuffled only when they can affect the result; segments are first shuffled as hashes. An anchor that
occurs once has no repeated window, and duplicate segments are counted and then sorted only once. All segments of an
anchor contain the same anchor bytes, so those bytes are replaced with a single symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.functions.sql import named_columns
from tillhouse.llm.anchors import Segments, split_into_segments
from tillhouse.llm.documents import join_document_results, document_key
from tillhouse.llm.suffix_array import build_suffix_array
from tillhouse.llm.workers import with_computed_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import default_settings, shuffle_partitions
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize, materialized

# A higher ratio gives fewer segments to shuffle, but longer ones to sort.
SLACK_RATIO = 3 / 8
# Anchors with few segments are batched into a suffix array of about this size, each with its own symbol.
SYMBOLS_PER_ARRAY = 1 << 13
SYMBOLS_PER_COMPARISON = 1 << 22
FIRST_ANCHOR_SYMBOL = 256
VARIANT_KEY = ["anchor", "content"]
# Every step materializes its output, so its shuffle files can be deleted afterwards.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class AnchorContext(NamedTuple):
    """The bytes around a distinct segment's anchor. Anchors with too many segments are split into ``blocks``."""

    anchor: int
    content: int
    blocks: int
    block: int
    left: bytes
    right: bytes


def remove_repeats(
    documents: DataFrame, length: int = 400, segments_per_block: int = 4096
) -> DataFrame:
    """Add ``removed`` (the maximal byte ranges covered by repeated substrings) and ``kept`` (the remaining bytes).

    Text is processed as UTF-8 bytes, so a range boundary can fall inside a character. A substring of ``length`` bytes
    is repeated if it also starts at any other position in the same or another document, even if the two overlap. All
    occurrences are removed. Substrings never span documents. Each range has a ``start`` and an exclusive ``end``.

    Null text is treated as empty, and text shorter than ``length`` is kept in full. Each row is a separate document
    regardless of its ID, so duplicate rows count as repeats of each other. Empty input returns no rows, and existing
    output columns are overwritten.

    Duplicate segments are identified by 128 hash bits. Each suffix array holds at most about ``segments_per_block``
    segments per anchor. Larger groups are split into blocks, whose distinct windows are then matched by hash.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    slack = int(length * SLACK_RATIO)
    with default_settings(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
        with materialized(_extract_segments(documents, length, slack)) as segments:
            candidates = materialize(_filter_shared_anchors(segments))
        example_sql = "min(struct(document, start, windows, lead))"
        variants = materialize(
            candidates.groupBy(VARIANT_KEY).agg(
                *named_columns(copies="count(*)", example=example_sql)
            )
        )
        contexts = materialize(
            _fetch_anchor_contexts(
                documents,
                _find_unresolved_variants(variants, segments_per_block),
                length,
                slack,
            )
        )
        bounds = _get_repeated_window_bounds(
            variants, materialize(_find_window_matches(contexts, slack))
        )
        ranges = materialize(
            _merge_repeated_spans(
                skew_aware_join(candidates, bounds, VARIANT_KEY, ["document", "start"]),
                length,
            )
        )
    joined_df = join_document_results(documents, ranges).withColumn(
        "removed", expr("coalesce(removed, array())")
    )
    return with_computed_columns(
        joined_df,
        ["text", "removed"],
        lambda *cols: zip(map(_remove_byte_ranges, *cols)),
        "kept binary",
    )


def _extract_segments(documents: DataFrame, length: int, slack: int) -> DataFrame:
    """Return one row per segment with its position and the hashes of its ``anchor`` and full ``content``."""

    def hash_segments(texts: list[bytes]) -> Iterable[tuple[np.ndarray, ...]]:
        segments = split_into_segments(texts, length, slack)
        content_hashes = _hash_byte_ranges(
            texts, segments.text, segments.start, segments.windows + length - 1
        )
        mask = _non_redundant_segment_mask(segments, content_hashes, length)
        text_indices, start, windows, lead = (column[mask] for column in segments)
        anchor_hashes = _hash_byte_ranges(
            texts, text_indices, start + lead, length - slack
        )
        split_points = np.searchsorted(text_indices, np.arange(1, len(texts)))
        positions = (column.astype(np.int32) for column in (start, windows, lead))
        return zip(
            *(
                np.split(column, split_points)
                for column in (*positions, anchor_hashes, content_hashes[mask])
            )
        )

    schema = "start array<int>, windows array<int>, lead array<int>, anchor array<long>, content array<long>"
    texts = documents.select(document_key().alias("document"), "text").where(
        octet_length("text") >= length
    )
    segmented_df = with_computed_columns(
        texts, ["text"], hash_segments, schema, ["text"]
    )
    return segmented_df.selectExpr(
        "document", "inline(arrays_zip(start, windows, lead, anchor, content))"
    )


def _hash_byte_ranges(
    texts: list[bytes],
    text_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
) -> np.ndarray:
    bounds = zip(*map(memoryview, (text_indices, starts, starts + sizes)), strict=True)
    substrings = (texts[text_index][start:end] for text_index, start, end in bounds)
    return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64).view(np.int64)


def _non_redundant_segment_mask(
    segments: Segments, content_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of segments to keep, pruning long runs of identical segments.

    Text with a short period can produce up to one segment per byte. Keeping the first, the last and one per ``length``
    bytes in between is enough to detect the repeat and cover the same bytes.
    """
    equals_prev = (content_hashes[1:] == content_hashes[:-1]) & (
        np.diff(segments.text) == 0
    )
    mask = np.ones(len(content_hashes), bool)
    mask[1:-1] = ~(equals_prev[:-1] & equals_prev[1:]) | (
        np.diff(segments.start[:-1] // length) > 0
    )
    return mask


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = materialize(
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return skew_aware_join(
        segments,
        shared_anchors.hint("shuffle_hash"),
        "anchor",
        ["document", "start"],
        "left_semi",
    )


def _find_unresolved_variants(
    variants: DataFrame, segments_per_block: int
) -> DataFrame:
    """Return all variants of anchors that have a single-occurrence variant, with each anchor's number of ``blocks``."""
    num_blocks_sql = f"ceil(count(*) / {segments_per_block})"
    anchor_stats = variants.groupBy("anchor").agg(
        *named_columns(blocks=num_blocks_sql, fewest="min(copies)")
    )
    return skew_aware_join(
        variants, anchor_stats.where("fewest = 1").drop("fewest"), "anchor", ["content"]
    )


def _fetch_anchor_contexts(
    documents: DataFrame, variants: DataFrame, length: int, slack: int
) -> DataFrame:
    """Fetch the bytes on both sides of each variant's anchor from its example document."""

    def extract_contexts(
        text: bytes, requests: list[dict]
    ) -> tuple[list[AnchorContext]]:
        contexts = []
        for anchor, content, num_blocks, start, windows, lead in map(
            dict.values, requests
        ):
            left = text[start : start + lead]
            right = text[start + lead + length - slack : start + windows + length - 1]
            contexts.append(
                AnchorContext(
                    anchor, content, num_blocks, content % num_blocks, left, right
                )
            )
        return (contexts,)

    request_sql = (
        "struct(anchor, content, blocks, example.start, example.windows, example.lead)"
    )
    requests = materialize(
        variants.groupBy("example.document").agg(
            *named_columns(wanted=f"collect_list({request_sql})")
        )
    )
    contexts_df = with_computed_columns(
        join_document_results(documents.select("doc_id", "text"), requests).where(
            "wanted is not null"
        ),
        ["text", "wanted"],
        lambda *cols: map(extract_contexts, *cols),
        "flanked array<struct<anchor: long, content: long, blocks: long, block: long, left: binary, right: binary>>",
        ["text", "wanted"],
    )
    return contexts_df.selectExpr("inline(flanked)").distinct()


def _find_window_matches(contexts: DataFrame, slack: int) -> DataFrame:
    """Find each segment's ``first`` and ``last`` repeated window, plus ``window`` hashes for cross-block matching."""
    schema = StructType.fromDDL(
        "anchor long, content long, first int, last int, window binary"
    )
    row_type = pa.struct(to_arrow_schema(schema))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            AnchorContext(**row) for batch in batches for row in batch.to_pylist()
        )
        for blocks in _batch_blocks(segments):
            yield pa.RecordBatch.from_struct_array(
                pa.array(_compare_adjacent_windows(blocks, slack), row_type)
            )

    partitioned_df = contexts.repartition(
        shuffle_partitions(contexts.sparkSession), "anchor", "block"
    )
    return partitioned_df.sortWithinPartitions("anchor", "block").mapInArrow(
        search_partition, schema
    )


def _batch_blocks(
    segments: Iterable[AnchorContext],
) -> Iterator[list[list[AnchorContext]]]:
    blocks, num_symbols = [], 0
    for _, block in groupby(segments, lambda segment: (segment.anchor, segment.block)):
        blocks.append(list(block))
        num_symbols += sum(
            len(segment.left) + 1 + len(segment.right) for segment in blocks[-1]
        )
        if num_symbols >= SYMBOLS_PER_ARRAY:
            yield blocks
            blocks, num_symbols = [], 0
    if blocks:
        yield blocks


def _compare_adjacent_windows(
    blocks: list[list[AnchorContext]], slack: int
) -> list[tuple]:
    """Build one suffix array and compare adjacent windows. With its anchor collapsed, each is ``slack`` + 1 symbols."""
    segments = [segment for block in blocks for segment in block]
    leads, sizes = np.array(
        [
            (len(segment.left), len(segment.left) + 1 + len(segment.right))
            for segment in segments
        ]
    ).T
    offsets = np.cumsum(sizes) - sizes
    segment_ids = np.arange(len(segments)).repeat(sizes)
    content = b"".join(segment.left + b"\0" + segment.right for segment in segments)
    symbols = np.frombuffer(content, np.uint8).astype(np.uint16)
    symbols[offsets + leads] = FIRST_ANCHOR_SYMBOL + np.arange(len(blocks)).repeat(
        [len(block) for block in blocks]
    )

    suffixes = build_suffix_array(symbols)
    starts = suffixes[suffixes + slack < (offsets + sizes)[segment_ids[suffixes]]]
    windows = sliding_window_view(symbols, slack + 1)
    equals_prev = np.zeros(len(starts) + 1, bool)
    for indices in np.array_split(
        np.arange(1, len(starts)), len(starts) * slack // SYMBOLS_PER_COMPARISON + 1
    ):
        equals_prev[indices] = (
            windows[starts[indices]] == windows[starts[indices - 1]]
        ).all(axis=1)

    rows = []
    repeated = np.sort(starts[equals_prev[:-1] | equals_prev[1:]])
    for seg_id, first, count in zip(
        *np.unique(segment_ids[repeated], return_index=True, return_counts=True)
    ):
        rows.append(
            (
                *segments[seg_id][:2],
                *(repeated[[first, first + count - 1]] - offsets[seg_id]).tolist(),
                None,
            )
        )
    is_split = np.array([segment.blocks > 1 for segment in segments])
    for start in starts[~equals_prev[:-1] & is_split[segment_ids[starts]]].tolist():
        segment, window_index = segments[segment_ids[start]], start - int(
            offsets[segment_ids[start]]
        )
        window_hash = xxh3_128_digest(
            content[start : start + slack + 1], len(segment.left) - window_index
        )
        rows.append((*segment[:2], window_index, window_index, window_hash))
    return rows


def _get_repeated_window_bounds(variants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each variant's ``first`` and ``last`` repeated window. The two overlap, covering all bytes in between."""
    duplicates = variants.where("copies > 1").selectExpr(
        *VARIANT_KEY, "0 as first", "example.windows - 1 as last"
    )
    window_hashes = matches.where("window is not null")
    join_keys = ["anchor", "window"]
    shared_windows = (
        window_hashes.groupBy(join_keys).count().where("count > 1").select(join_keys)
    )
    cross_block_matches = skew_aware_join(
        window_hashes, shared_windows, join_keys, ["content"], "left_semi"
    )
    all_matches = union_by_name(
        [duplicates, matches.where("window is null"), cross_block_matches]
    )
    return all_matches.groupBy(VARIANT_KEY).agg(
        *named_columns(first="min(first)", last="max(last)")
    )


def _merge_repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    """Merge each document's repeated spans into ``removed`` ranges.

    Spans that start later also end later, so only adjacent spans need to be compared.
    """
    span_sql = f"struct(start + first as start, start + last + {length} as end)"
    spans = segments.groupBy("document").agg(
        *named_columns(spans=f"sort_array(collect_set({span_sql}))")
    )
    gaps_sql = "filter(arrays_zip(array_prepend(spans.end, null), spans.start), gap -> coalesce(gap.`0` < gap.start, true))"
    ranges_sql = "zip_with(array_compact(gaps.start), array_compact(gaps.`0`), (a, b) -> named_struct('start', a, 'end', b))"
    return spans.selectExpr("document", f"{gaps_sql} as gaps").selectExpr(
        "document", f"{ranges_sql} as removed"
    )


def _remove_byte_ranges(text: bytes, runs: list[dict]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run.values()), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
