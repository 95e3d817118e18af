from __future__ import annotations

from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir
from tillhouse.llm.packing import (
    DocumentTokenizer,
    pack_sequences,
    sequences,
    tokenize_into_pieces,
)
from tillhouse.llm.packing_plan import (
    Plan,
    enumerate_exact_patterns,
    fit_pattern_counts,
)
from tillhouse.llm.queries import pattern_packing
from tillhouse.llm.token_ids import pack_token_ids, resolve_tokenizer_file
from tillhouse.storage.frames import create_small_df

EDGE_CASE_FRAGMENTS = [
    *"aJΣé÷\u030c\u0301 '\n\x0b\x1c\xa0.,!1",
    "'s",
    "'S",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer(
        resolve_tokenizer_file("word_bpe_49k.json"), end_id=1, by_word=True
    )


@pytest.fixture(scope="module")
def expected_ids():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_file("word_bpe_49k.json"))
    )
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) triples have no gaps, overlaps or overflow; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=24))
def test_plan_places_each_piece_exactly_once(counts):
    plan = Plan(np.array([0, *counts]))
    placements = []
    piece_indices = defaultdict(list)
    for (
        length,
        first_piece,
        per_sequence,
        first_sequence,
        repeats,
        offset,
    ) in plan.placements:
        for piece in range(per_sequence * repeats):
            piece_indices[length].append(first_piece + piece)
            placements.append(
                (
                    first_sequence + piece // per_sequence,
                    offset + piece % per_sequence * length,
                    length,
                )
            )
    assert all(
        sorted(piece_indices[length]) == list(range(count))
        for length, count in enumerate(counts, 1)
    )
    assert validate_and_count_sequences(placements, len(counts)) == plan.sequences


def test_pattern_packing_is_optimal_where_greedy_best_fit_is_not():
    """Greedy best fit alone pairs the length-4 pieces, leaving 20% of those sequences unused."""
    histogram = np.array([0, 0, 0, 2 * 10**9, 10**9, 0, 0, 0, 0, 0, 0])
    patterns = enumerate_exact_patterns(histogram)
    assert patterns.tolist() == [[4, 3, 3, 0, 0, 0]]
    assert fit_pattern_counts(patterns, histogram) == pytest.approx([10**9])
    assert Plan(histogram).sequences == 10**9


def test_patterns_pack_most_of_large_corpus_with_minimal_padding():
    lengths = (
        np.random.default_rng(1).lognormal(4.5, 1, size=10**6).astype(int) % 512 + 1
    )
    plan = Plan(np.bincount(lengths))
    assert plan.sequences <= 1.001 * lengths.sum() / 512
    assert plan.sequences_from_patterns >= 0.95 * plan.sequences


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, expected_ids, text):
    assert tokenizer.encode(text.encode()) == pack_token_ids(expected_ids(text))


def test_whitespace_preserving_tokenizer_only_supports_full_text_encoding():
    tokenizer_path = resolve_tokenizer_file("byte_bpe_50k.json")
    text = "Two  Words."
    expected = (
        Tokenizer.from_file(str(tokenizer_path))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert DocumentTokenizer(tokenizer_path, end_id=7).encode(
        text.encode()
    ) == pack_token_ids([*expected, 7])
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer(tokenizer_path, end_id=7, by_word=True)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, expected_ids
):
    rng = Random(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((n, random_text(rng, n)) for n in range(10, 50)),
        (60, random_text(rng, 5000)),
    ]
    rows += [(61, "a " * 63), (62, "a " * 64), (None, "twice"), (None, "twice")]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows), "piece", "length"),
        tokenizer,
        64,
    )
    packed_df = pack_sequences(
        pieces_df.selectExpr("*", "'old' as offset", "'mine' as position"), 64
    )
    packed_rows = packed_df.collect()
    tokens_by_sequence = {
        row.sequence_id: row.token_ids for row in sequences(packed_df).collect()
    }
    assert {row.position for row in packed_rows} == {"mine"}
    assert validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    ) == len(tokens_by_sequence)
    expected = [
        (doc_id, start, pack_token_ids(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, expected_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            r.doc_id,
            r.start,
            bytes(tokens_by_sequence[r.sequence_id][4 * r.offset :][: 4 * r.length]),
        )
        for r in packed_rows
    ]
    assert_same_rows(actual, expected)


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark, tokenizer):
    assert (
        pack_sequences(
            tokenize_into_pieces(documents(spark, []), tokenizer, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_small_df(spark, [(0,), (None,), (9,), (8,)], "length int"),
            8,
            key=["length"],
        )


def test_query_packs_sample_table_near_optimally(spark, expected_ids):
    actual = pattern_packing(spark, data_dir("sf0.001")).collect()
    expected = []
    for doc_id, text in read_table_rows("sf0.001", "documents", "doc_id", "text"):
        ids = expected_ids(text)
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start:][:4096]),
                    crc32(pack_token_ids(ids[start:][:4096])),
                )
            )
    assert_same_rows([row[:5] for row in actual], expected)
    num_sequences = validate_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in actual], 4096
    )
    assert num_sequences <= sum(row.length for row in actual) // 4096 + 2
