"""Detect which incoming rows are new and which are already stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tillhouse.functions.sql import quoted_names, named_columns

# Caps a broadcast Bloom filter at 16 MB of values. The false positive rate is 1% with 5 million keys.
BLOOM_FILTER_WORDS = 1 << 20
KEYS_PER_WORD = 5
MAX_KEYS_PER_WORD = 25


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a filter on the min/max range of ``column`` in ``rows``; it matches nothing if there are no non-null values.

    Extracts are split into files in key order, so data skipping lets a batch avoid scanning most of a stored table.
    """
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return col(column).between(min_value, max_value)


class KeyBloomFilter:
    """Split rows, without shuffling them, into those whose key may be in ``incoming`` and those whose key is not.

    Each key sets three bits in a Bloom filter stored as a table of at most ``num_words`` words. More keys only raise the
    false positive rate, never that size limit. A given key gets the same result in every table.
    """

    def __init__(self, incoming: DataFrame, key: Sequence[str], num_words: int):
        key_hash = f"xxhash64({quoted_names(key)})"
        word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        self._words = broadcast(
            incoming.groupBy(*named_columns(_word=word_index)).agg(
                *named_columns(_bits=f"bit_or({bitmask})")
            )
        )
        self._passes = expr(f"{word_index} = _word and ({bitmask}) & ~_bits = 0")

    def touched(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_semi")

    def untouched(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._words, self._passes, "left_anti")


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all ``stored`` rows whose key is in ``incoming``, plus a few false positives, without shuffling them."""
    return KeyBloomFilter(incoming, key, BLOOM_FILTER_WORDS).touched(stored)


def build_bloom_filter_if_selective(
    keys: DataFrame, key_count: int, total_count: int
) -> KeyBloomFilter | None:
    """Build a Bloom filter for ``key_count`` distinct ``keys``, or return None if it can't exclude most of ``total_count``."""
    if (
        2 * key_count >= total_count
        or key_count > MAX_KEYS_PER_WORD * BLOOM_FILTER_WORDS
    ):
        return None
    return KeyBloomFilter(
        keys, keys.columns, min(key_count // KEYS_PER_WORD + 1, BLOOM_FILTER_WORDS)
    )


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``, using null-safe equality.

    Equivalent to ``subtract``, but with one shuffle instead of two and map-side deduplication.
    """
    combined = incoming.withColumn("_seen", lit(False)).unionByName(
        existing.withColumn("_seen", lit(True))
    )
    return (
        combined.groupBy(*incoming.columns)
        .agg(*named_columns(_seen="bool_or(_seen)"))
        .filter("not _seen")
        .drop("_seen")
    )
