from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillhouse.llm import anchors
from tillhouse.llm.queries import suffix_array_dedup
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_array import build_suffix_array


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        removed_spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, removed_spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def to_result_tuples(rows):
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.integers(0, 2), max_size=60) | st.lists(st.integers(0, 999)),
    st.integers(1, 4),
)
def test_suffix_array_matches_naive_sort(pattern, repeats):
    symbols = pattern * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@pytest.mark.parametrize("sweep", [5, 1 << 16])
def test_each_window_has_one_content_defined_anchor(monkeypatch, sweep):
    monkeypatch.setattr(anchors, "WINDOWS_PER_SWEEP", sweep)
    rng = Random(1)
    texts = [
        bytes(rng.choices(b"ab", k=rng.choice([0, 7, 8, 9, 80]))) for _ in range(60)
    ]
    covered_windows, anchor_offsets = [], {}
    for text_index, start, num_windows, anchor_offset in zip(
        *anchors.split_into_segments(texts, 8, 3)
    ):
        for i in range(num_windows):
            covered_windows.append((text_index, start + i))
            assert (
                anchor_offsets.setdefault(
                    texts[text_index][start + i :][:8], anchor_offset - i
                )
                == anchor_offset - i
            )
    assert covered_windows == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 7)
    ]
    assert set(anchor_offsets.values()) == {0, 1, 2, 3}


def test_removes_only_repeats_meeting_min_length(spark):
    rng = Random(2)
    exact_text, short_text, split_text = (
        random_text(rng, 200)[:size] for size in (400, 399, 400)
    )
    rows = [
        (1, f"<{exact_text}>{short_text}!"),
        (2, f"[{exact_text}]{short_text}?"),
        (3, split_text),
        (4, split_text[:200]),
        (5, split_text[200:]),
    ]
    actual = {
        row.doc_id: list(map(tuple, row.removed))
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert actual == {1: [(1, 401)], 2: [(1, 401)], 3: [], 4: [], 5: []}


@pytest.mark.parametrize(
    ("length", "per_block", "broadcast_bytes"),
    [(40, 4096, "10m"), (16, 2, "-1"), (1, 2, "10m")],
)
def test_edge_case_rows_match_brute_force(spark, length, per_block, broadcast_bytes):
    rng = Random(length)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    excerpts = [passage[rng.randrange(60) :][: rng.randrange(150)] for _ in range(50)]
    rows = [
        (n, random_text(rng, 3) + excerpt + "é" * n)
        for n, excerpt in enumerate(excerpts)
    ]
    rows += [(n, "".join(rng.choices("ab", k=300))) for n in range(50, 60)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 60),
        (70, "z" * (length + 1)),
        (71, "xyw" * 100),
        (72, long_text + long_text[500:900]),
    ]
    rows += [(None, random_text(rng, 30))] * 2 + [(3, random_text(rng, 30))]
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        actual = remove_repeats(
            with_conflicting_columns(documents(spark, rows), "removed", "kept"),
            length,
            per_block,
        ).collect()
    assert_conflicting_columns_preserved(actual)
    support.assert_same_rows(
        to_result_tuples(actual), brute_force_remove_repeats(rows, length)
    )


def test_long_periodic_texts_have_bounded_write_volume(spark):
    rows = [
        (1, "<" + "a" * 1_000_000 + ">"),
        (2, "word " * 100_000),
        (3, "b" * 400),
        (4, "c" * 401),
    ]
    with support.work_done(spark) as metrics:
        actual = to_result_tuples(remove_repeats(documents(spark, rows)).collect())
    expected = [
        (1, [(1, 1_000_001)], b"<>"),
        (2, [(0, 500_000)], b""),
        (3, [], b"b" * 400),
        (4, [(0, 401)], b""),
    ]
    assert sorted(actual) == expected and metrics["written"] < 20_000


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = read_table_rows("sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for (_, text), (doc_id, removed_spans, deduped_bytes) in zip(
            rows, brute_force_remove_repeats(rows, 400)
        )
    ]
    support.assert_same_rows(
        suffix_array_dedup(spark, support.data_dir("sf0.001")).collect(), expected
    )
