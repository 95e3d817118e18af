"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, posexplode, struct
from tokenizers import Tokenizer

from tillhouse.llm.packing_plan import Placement, Plan
from tillhouse.llm.token_ids import ID_BYTES, TokenIdCache, pack_token_ids
from tillhouse.llm.workers import with_computed_columns
from tillhouse.operators.ordering import with_running_total
from tillhouse.storage.scratch import materialize

# Matches a punctuation mark after a-z, or after a UTF-8 encoded lowercase letter from U+00DF to U+00FF.
AFTER_LETTER = rb"%(sign)s(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))"
STOP_AFTER_LETTER, COMMA_AFTER_LETTER = (
    re.compile(AFTER_LETTER % {b"sign": punct}) for punct in (rb"\.", b",")
)
# In UTF-8, every accent that can combine with an ASCII letter begins with one of these bytes.
COMBINING_ACCENTS = (b"\xcc", b"\xcd")
PROBE_TEXT = "It's  a Test, of\n12.5 words... Été, PROBES.".encode()


class DocumentTokenizer:
    """Encode documents with a ``tokenizers`` definition file and append an end-of-document token ID.

    Set ``by_word`` for a tokenizer that lowercases, drops whitespace and splits letters from punctuation. Such a
    tokenizer gives the same IDs for a text as for its words encoded separately, so tasks can cache the IDs per word.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = by_word
        if by_word and self._memo.ids_of(self._words(PROBE_TEXT)) != _encode_text(
            self._tokenizer, PROBE_TEXT
        ):
            raise ValueError(f"the tokenizer in {path} doesn't encode word by word")

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(self, text: bytes) -> bytes:
        ids = (
            self._memo.ids_of(self._words(text))
            if self.by_word
            else _encode_text(self._tokenizer, text)
        )
        return ids + pack_token_ids([self.end_id])

    def _words(self, text: bytes) -> list[bytes]:
        """Split text into words, lowercasing it and separating periods and commas where that is safe.

        This normalization more than halves the number of distinct words in a corpus.
        """
        lowercased = text.lower()
        if any(marker in lowercased for marker in self._marks_where_case_matters):
            return text.split()
        return COMMA_AFTER_LETTER.sub(
            b" ,", STOP_AFTER_LETTER.sub(b" .", lowercased)
        ).split()

    @cached_property
    def _marks_where_case_matters(self) -> set[bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return {
            *COMBINING_ACCENTS,
            *(token.content.encode().lower() for token in added_tokens),
        }

    @cached_property
    def _memo(self) -> TokenIdCache:
        """Per-word token ID cache. It has no reference to ``self``, so a worker frees it as soon as the job ends."""
        return TokenIdCache(
            partial(_encode_word, self._tokenizer, self._marks_where_case_matters)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return pack_token_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _encode_word(tokenizer: Tokenizer, exceptions: set[bytes], word: bytes) -> bytes:
    """Encode one word. Plain a-z words skip normalization and pre-tokenization, which are costly no-ops for them."""
    if word.isalpha() and word.islower() and word not in exceptions:
        return pack_token_ids(
            [token.id for token in tokenizer.model.tokenize(word.decode())]
        )
    return _encode_text(tokenizer, word)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int
) -> DataFrame:
    """Tokenize each document without truncation and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns one row per piece with ``doc_id``, the zero-based ``piece`` index, the token offset ``start``, ``length``
    and ``token_ids``. Null or empty text yields only the end-of-document ID. Duplicate rows each produce their own
    pieces, a null ``doc_id`` is preserved, and other columns are ignored.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(tokenizer)
    piece_bytes = capacity * ID_BYTES

    def tokenize(texts: list[bytes]) -> list[tuple[list[bytes]]]:
        encoded = map(tokenizer_bc.value.encode, texts)
        return [
            (
                [
                    ids[start : start + piece_bytes]
                    for start in range(0, len(ids), piece_bytes)
                ],
            )
            for ids in encoded
        ]

    df = with_computed_columns(
        documents.select("doc_id", "text"),
        ["text"],
        tokenize,
        "pieces array<binary>",
        ["text"],
    )
    return df.select(
        "doc_id", posexplode("pieces").alias("piece", "token_ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {capacity}L as start",
        f"length(token_ids) div {ID_BYTES} as length",
        "token_ids",
    )


def pack_sequences(
    pieces: DataFrame, capacity: int, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Only the length histogram is collected to the driver. The
    resulting plan maps the n-th piece of each length to its position, and is broadcast because its size depends only
    on the capacity. Pieces of the same length are numbered in ``key`` order, in slices, so that a skewed length is
    spread over many tasks. Rows that tie on ``key`` each get their own position. Empty input returns no rows, and
    existing output columns are overwritten.
    """
    keyed_df = materialize(
        pieces.select(struct("*").alias("row"), "length", struct(*key).alias("key"))
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        keyed_df.groupBy(expr(f"if(length between 1 and {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    placements = np.array(Plan(histogram).placements, np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    numbered_df = with_running_total(keyed_df, "length", ["key"], "length").selectExpr(
        "row", "position - 1 as number"
    )
    join_condition = expr(
        "row.length = length and number - first_piece between 0 and per_sequence * sequences - 1"
    )
    return numbered_df.join(broadcast(plan_df), join_condition).select(
        *(
            col("row")[name].alias(name)
            for name in pieces.drop("sequence_id", "offset").columns
        ),
        expr("first_sequence + (number - first_piece) div per_sequence as sequence_id"),
        expr("offset + (number - first_piece) % per_sequence * length as offset"),
    )


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids`` and its pieces' ordered ``doc_ids`` and ``offsets``."""
    grouped_df = packed_pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, token_ids))) as pieces")
    )
    return grouped_df.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, x'', (ids, more) -> concat(ids, more)) as token_ids",
        "pieces.doc_id as doc_ids",
        "pieces.offset as offsets",
    )
