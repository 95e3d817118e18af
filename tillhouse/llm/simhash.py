"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, then bucketed so that every near-duplicate pair shares at least one task: with the
bits split into ``max_distance + 1`` blocks, such a pair must match on a whole block. Each task searches its partition
with a Gray-order hierarchical index and returns a spanning forest rather than all pairs.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pandas_udf
from xxhash import xxh64_intdigest

from tillhouse.functions.sql import quoted_names, named_columns
from tillhouse.llm.documents import hint_hash_join, document_key, unused_column_name
from tillhouse.llm.gray_index import GrayIndex
from tillhouse.llm.workers import ship_library, with_computed_columns
from tillhouse.operators.components import contract_to_stars
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import shuffle_partitions
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
FINGERPRINTS_PER_INDEX = 50_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of a text. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lower-cased. Shingles are ``shingle_words`` consecutive words,
    duplicates included, or all words of a shorter text. Two fingerprints are connected if their Hamming distance is at
    most ``max_distance``.

    Null or blank text has fingerprint 0 and is clustered like any other. Rows that share an id are fingerprinted
    independently. ``component_id`` is null only if every id in the component is null. A bit set in exactly half of the
    hashes is 0. Texts are never truncated, empty input gives empty output, and extra columns are ignored.
    """
    return _assign_clusters(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id as component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_near_duplicates`` cluster: one with the smallest id.

    Ties on id are broken by the smallest text hash, then by the smallest string representation of the other columns,
    so the result is deterministic regardless of partitioning or retries.
    """
    key_col = unused_column_name(documents, "document")
    rank_col = unused_column_name(documents, "copy")
    clusters_df = _assign_clusters(documents, shingle_words, max_distance)
    leaders_df = materialize(
        clusters_df.where("document = leader")
        .select(col("leader").alias(key_col))
        .distinct()
    )
    tiebreaker = expr(f"string(struct({quoted_names(documents.drop('text').columns)}))")
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    deduped_df = (
        documents.withColumn(key_col, document_key())
        .withColumn(rank_col, row_number)
        .where(col(rank_col) == 1)
    )
    # Use an inner join: a semi-join would be pushed below the window, shuffling the texts twice.
    return deduped_df.join(hint_hash_join(leaders_df), key_col).drop(key_col, rank_col)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``parent`` that transitively connect all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Buckets larger than
    ``max_bucket_size`` are split recursively on blocks of their remaining bits.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    ship_library(fingerprints.sparkSession)

    def find_edges(partition: pa.Table) -> pa.Table:
        index = GrayIndex(
            partition["fingerprint"].to_numpy().view(np.uint64),
            partition["mask"][0].as_py() % 2**BITS,
        )
        endpoints = np.array(index.spanning_links(max_distance)).view(np.int64)
        return pa.table(
            {"node": endpoints.max(axis=0), "parent": endpoints.min(axis=0)}
        )

    num_partitions = max(
        shuffle_partitions(fingerprints.sparkSession),
        fingerprints.count() // FINGERPRINTS_PER_INDEX,
    )
    bucketed_df = _assign_lsh_buckets(
        fingerprints, max_distance, max_bucket_size
    ).selectExpr(
        "fingerprint", "mask", f"pmod(xxhash64(bucket), {num_partitions}) as share"
    )
    return bucketed_df.groupBy("mask", "share").applyInArrow(
        find_edges, "node long, parent long"
    )


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the key of its cluster's ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    hashed_df = with_computed_columns(
        documents.select(document_key().alias("document"), "text"),
        ["text"],
        lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
        "fingerprint long",
        without=["text"],
    )
    hashed_df = materialize(hashed_df)
    edges_df = build_hamming_edges(
        materialize(hashed_df.select("fingerprint").distinct()), max_distance
    )
    roots_df = contract_to_stars(edges_df).withColumnRenamed("node", "fingerprint")
    clustered_df = materialize(
        skew_aware_join(
            hashed_df, roots_df, "fingerprint", ["document"], "left"
        ).selectExpr("document", "fingerprint", "coalesce(parent, fingerprint) as root")
    )
    leaders_df = clustered_df.groupBy("root").agg(
        *named_columns(leader="min(struct(isnull(document.doc_id), document)).document")
    )
    return skew_aware_join(clustered_df, leaders_df, "root", ["document"])


def _assign_lsh_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Explode each ``fingerprint`` into one row per ``mask``, with the masked bits as its ``bucket``."""

    @pandas_udf("array<long>")
    def extend_masks(masks: pd.Series) -> pd.Series:
        return masks.map(
            {mask: _extend_mask(int(mask), max_distance) for mask in masks.unique()}
        )

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("fingerprint", explode(masks).alias("mask"))
        return exploded_df.selectExpr("*", "fingerprint & mask as bucket")

    keys, final_dfs = ["mask", "bucket"], []
    pending_df = apply_masks(
        fingerprints, lit(_extend_mask(0, max_distance)).cast("array<long>")
    )
    should_split = f"count > {max_bucket_size} and bit_count(~mask) > {max_distance}"
    while not (
        oversized_df := materialize(
            pending_df.groupBy(keys).count().where(should_split).select(keys)
        )
    ).isEmpty():
        final_dfs.append(
            skew_aware_join(
                pending_df, oversized_df, keys, ["fingerprint"], "left_anti"
            )
        )
        pending_df = materialize(
            apply_masks(
                skew_aware_join(
                    pending_df, oversized_df, keys, ["fingerprint"], "left_semi"
                ),
                extend_masks("mask"),
            )
        )
    return union_by_name([*final_dfs, pending_df])


def _extend_mask(mask: int, max_distance: int) -> list[int]:
    """Return signed masks that extend ``mask``. Near duplicates that match on ``mask`` match on at least one."""
    free_bits = np.array(
        [1 << bit for bit in range(BITS) if not mask >> bit & 1], np.uint64
    )
    return [
        mask | int(block.sum().view(np.int64))
        for block in np.array_split(free_bits, max_distance + 1)
    ]
