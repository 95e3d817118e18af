"""Byte-level BPE encoding and decoding with a given table of ranks.

A text is split into pre-tokens by a regex, and each is encoded independently. A minimal perfect hash lookup handles
pre-tokens that are already in the vocabulary. The rest are merged from single bytes, using a linked list of tokens
and a min-heap of adjacent pairs ordered by rank, so a pre-token of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import sys
import unicodedata
from base64 import b64decode
from collections.abc import Mapping
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillhouse.llm.perfect_hash import PerfectHashTable
from tillhouse.llm.token_ids import ID_BYTES, TokenIdCache, pack_token_ids
from tillhouse.llm.workers import with_computed_columns

# Matches contractions, then runs of letters, digits or other symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Sentinel for both ends of a pre-token, and for a part that has been merged into its left neighbour.
NO_PART = -1

Merges = Mapping[int, Mapping[int, int]]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {b64decode(token): int(rank) for token, rank in entries}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each full text and add ``token_ids``, the token ranks packed as little-endian uint32 values.

    There are no special tokens. On rank ties, the leftmost pair merges first. Null or empty text produces no ids, and
    invalid UTF-8 is replaced with U+FFFD. Rows are encoded without a shuffle or deduplication, and only the vocabulary
    is broadcast. Empty input gives empty output. An existing ``token_ids`` column is replaced.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))
    return with_computed_columns(
        documents,
        ["text"],
        lambda texts: zip(map(encoder.value.encode, texts)),
        "token_ids binary",
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for null input, and null if an id is unknown."""
    decoder = df.sparkSession.sparkContext.broadcast(Decoder(ranks))
    return with_computed_columns(
        df,
        ["token_ids"],
        lambda values: zip(map(decoder.value.decode, values)),
        "decoded binary",
    )


def round_trip(
    documents: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Replace ``text`` with the output columns of ``encode`` and ``decode``, using one Python worker per task.

    Separate steps would use two workers that swap roles between tasks, so both would have to warm a pre-token cache.
    """
    codec = documents.sparkSession.sparkContext.broadcast(
        (Encoder(ranks, pattern), Decoder(ranks))
    )

    def encode_and_decode(texts: list[bytes]) -> list[tuple[bytes, bytes]]:
        encoder, decoder = codec.value
        return [(ids, decoder.decode(ids)) for ids in map(encoder.encode, texts)]

    return with_computed_columns(
        documents,
        ["text"],
        encode_and_decode,
        "token_ids binary, decoded binary",
        without=["text"],
    )


class Decoder:
    """Decodes one value at a time. Arrow's ``take`` stores tokens contiguously, so its data buffer is the text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens.get, range(max(tokens, default=0) + 1)), pa.large_binary()
        )

    def decode(self, ids: bytes) -> bytes | None:
        count, trailing_bytes = divmod(len(ids), ID_BYTES)
        try:
            tokens = self.tokens.take(
                pa.Array.from_buffers(pa.uint32(), count, [None, pa.py_buffer(ids)])
            )
        except IndexError:
            return None
        if trailing_bytes or tokens.null_count:
            return None
        return tokens.buffers()[-1][: tokens.total_values_length].to_pybytes()


class Encoder:
    """Encodes one text at a time. Each instance caches recently seen pre-tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.vocabulary = PerfectHashTable(ranks)
        self.merges = _build_merge_table(ranks)
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must have no capturing groups")

    def __getstate__(self) -> dict:
        return {
            "vocabulary": self.vocabulary,
            "merges": self.merges,
            "pattern": self.pattern,
        }

    def encode(self, text: bytes) -> bytes:
        return self._memo.ids_of(self._pre_tokens(text.decode(errors="replace")))

    def _pre_tokens(self, text: str) -> list[str]:
        """Split ``text`` into pre-tokens.

        The ``regex`` module recognizes newer Unicode letters than tiktoken does, so text that contains them falls
        back to a slower engine whose Unicode tables match tiktoken's.
        """
        if text.isascii() or _get_recent_unicode_alphanumerics().isdisjoint(text):
            return self.pattern.findall(text, concurrent=False)
        splitter = Split(Regex(self.pattern.pattern), "removed", invert=True)
        return [pre_token for pre_token, _ in splitter.pre_tokenize_str(text)]

    @cached_property
    def _memo(self) -> TokenIdCache:
        get_rank = self.vocabulary.get
        merges = self.merges
        byte_ranks = [get_rank(bytes([byte])) for byte in range(256)]

        def encode_pre_token(pre_token: str) -> bytes:
            piece = pre_token.encode()
            rank = get_rank(piece)
            return pack_token_ids(
                _merged([byte_ranks[byte] for byte in piece], merges)
                if rank is None
                else [rank]
            )

        return TokenIdCache(encode_pre_token)


@cache
def _get_recent_unicode_alphanumerics() -> frozenset[str]:
    """Return the letters and digits that are too new for Python's Unicode tables. Regex engines disagree on these."""
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return frozenset(
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    )


def _build_merge_table(ranks: Mapping[bytes, int]) -> Merges:
    """Build a lookup table in which ``merges[left_rank][right_rank]`` is the rank of the merged token."""
    merges = {rank: {} for rank in (NO_PART, *ranks.values())}
    for token, rank in ranks.items():
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                merges[ranks[token[:split_at]]][ranks[token[split_at:]]] = rank
    return merges


def _merged(parts: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges to a pre-token's byte ranks until no adjacent pair forms a token.

    Each part is stored at the index of its first byte. A heap entry packs a pair's rank and index into one integer,
    and is stale if the pair at that index no longer merges to that rank.
    """
    size = len(parts)
    heap = [
        rank * size + i
        for i in range(size - 1)
        if (rank := merges[parts[i]].get(parts[i + 1])) is not None
    ]
    heapify(heap)
    parts, next_idx, prev_idx = (
        [*parts, NO_PART],
        [*range(1, size + 1)],
        [*range(-1, size)],
    )
    while heap:
        merged_rank, left = divmod(heappop(heap), size)
        right = next_idx[left]
        if merges[parts[left]].get(parts[right]) != merged_rank:
            continue
        before, after = prev_idx[left], next_idx[right]
        parts[left], parts[right] = merged_rank, NO_PART
        next_idx[left], prev_idx[after] = after, left
        if (rank := merges[parts[before]].get(merged_rank)) is not None:
            heappush(heap, rank * size + before)
        if (rank := merges[merged_rank].get(parts[after])) is not None:
            heappush(heap, rank * size + left)
    return [part for part in parts if part != NO_PART]
