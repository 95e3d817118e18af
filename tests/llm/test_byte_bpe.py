from __future__ import annotations

import sys
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir
from tillhouse.llm import byte_bpe
from tillhouse.llm.perfect_hash import PerfectHashTable
from tillhouse.llm.queries import byte_bpe_round_trip
from tillhouse.llm.token_ids import TokenIdCache, pack_token_ids, resolve_tokenizer_file
from tillhouse.storage.frames import create_small_df


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(reference_encoding.encode_ordinary(text or ""))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.binary(max_size=4), st.integers()), st.binary(max_size=4))
def test_perfect_hash_is_minimal_and_handles_unknown_keys(entries, probe_key):
    table = PerfectHashTable(entries)
    assert sorted(map(table.slot, entries)) == list(range(len(entries)))
    assert all(table.get(key) == entries.get(key) for key in [*entries, probe_key])


@settings(deadline=None, database=None, max_examples=300)
@given(st.text() | st.text("ae 's\n\t1!é"))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, expected_ids, text):
    assert encoder.encode(text.encode()) == expected_ids(text)


def test_encoding_matches_tiktoken_across_code_points(encoder, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 257),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encoder.encode(text.encode()) == expected_ids(text)


def test_token_id_cache_stays_within_budget_for_long_words():
    cache = TokenIdCache(bytes.upper, budget=2000)
    words = [b"a" * size for size in (*range(40), 5000, 3, 3)]
    assert cache.ids_of(words) == b"".join(words).upper()
    assert list(cache) == [b"aaa"]


def test_equal_ranks_merge_left_to_right():
    minimal_ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    assert byte_bpe.Encoder(minimal_ranks).encode(b"aaa") == pack_token_ids(
        [256, ord("a")]
    )
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Encoder({b"a": 0})


def in_two_steps(rows, ranks):
    return byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks)


@pytest.mark.parametrize("trip", [in_two_steps, byte_bpe.round_trip])
def test_edge_case_rows_round_trip(spark, ranks, expected_ids, trip):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (None, "same"),
        (20, "ab" * 50_000),
        (21, random_text(Random(1), 500_000)),
    ]
    actual = trip(
        with_conflicting_columns(documents(spark, rows), "token_ids", "decoded"), ranks
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, bytes(row.token_ids), bytes(row.decoded)) for row in actual],
        [(doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows],
    )


def test_handles_null_ids_unknown_ids_and_empty_input(spark, ranks):
    input_df = create_small_df(
        spark, [(None,), (pack_token_ids([10**6]),)], "token_ids binary"
    )
    assert [row.decoded for row in byte_bpe.decode(input_df, ranks).collect()] == [
        b"",
        None,
    ]
    assert byte_bpe.encode(documents(spark, []), ranks).collect() == []


def test_missing_ranks_and_malformed_ids_decode_to_null():
    decode = byte_bpe.Decoder({b"a": 0, b"bc": 2}).decode
    assert decode(pack_token_ids([2, 0, 2])) == b"bcabc"
    assert {
        decode(pack_token_ids([0, 1])),
        decode(pack_token_ids([2**32 - 1])),
        decode(pack_token_ids([0]) + b"\0"),
    } == {None}


def test_query_digests_match_tiktoken(spark, expected_ids):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_table_rows("sf0.001", "documents", "doc_id", "text")
    ]
    assert_same_rows(
        byte_bpe_round_trip(spark, data_dir("sf0.001")).collect(), expected
    )
