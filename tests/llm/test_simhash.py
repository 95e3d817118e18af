from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, settings
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.queries import simhash_dedup
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    cluster_near_duplicates,
)
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.scratch import materialize


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def find_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, find_near_pairs(fingerprints, 4))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(member_ids, default=None)


def generate_clustered_codes(rng, count):
    """Generate fingerprints that form clusters and chains by flipping a few bits of an earlier fingerprint."""
    fingerprints = [rng.getrandbits(64) for _ in range(min(count, 5))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> np.uint64(1))), ranks)


@pytest.mark.parametrize("count", [1, 2, 5, 17, 600])
def test_index_near_pairs_match_brute_force(count):
    fingerprints = generate_clustered_codes(Random(count), count)
    index = GrayIndex(np.array(fingerprints, np.uint64))
    actual = [
        index.fingerprints[list(pair)].tolist()
        for batch in index.near_pairs(4)
        for pair in zip(*batch)
    ]
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, find_near_pairs(fingerprints, 4))
    )


def test_parent_nodes_store_shared_bits_once():
    index = GrayIndex(np.array([0xF0, 0xF1, 0xF2, 0xF3], np.uint64))
    leaves, root = index.levels
    assert leaves.mask.tolist() == [3] * 4 and root.pattern.tolist() == [0xF0]


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(4, 4096), (4, 12), (1, 5), (0, 5)]
)
def test_hamming_edges_yield_same_components_as_all_pairs(
    spark, distance, bucket_limit
):
    fingerprints = [
        unsigned - 2**64 * (unsigned >> 63)
        for unsigned in generate_clustered_codes(Random(2), 400)
    ]
    input_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = build_hamming_edges(input_df, distance, bucket_limit).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_has_linear_edge_count(spark):
    edges = (
        build_hamming_edges(spark.range(2048).toDF("fingerprint"), 4)
        .distinct()
        .collect()
    )
    assert (
        len(edges) < 2 * 2048 and len({node for edge in edges for node in edge}) == 2048
    )


def test_edge_case_rows_match_brute_force(spark):
    rng = Random(3)
    original = random_text(rng, 900)
    long_text = random_text(rng, 40_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (5, original),
        (5, original),
        (3, original.upper() + " more"),
        (None, original),
    ]
    rows += [
        (None, "alone without an id"),
        (30, long_text),
        (31, long_text + " end"),
        (31, "another text under this id"),
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    expected = list(brute_force_clusters(rows))
    actual = cluster_near_duplicates(input_df).collect()
    assert_same_rows(
        [
            (doc_id, f"{fingerprint % 2**64:016x}", component_id)
            for doc_id, fingerprint, component_id in actual
        ],
        expected,
    )

    deduped = drop_near_duplicates(input_df)
    assert deduped.columns == input_df.columns
    assert_conflicting_columns_preserved(deduped := deduped.collect())
    assert_same_rows(
        [(row.doc_id,) for row in deduped],
        zip([None, 3, 10, 14, 15, 16, 17, 18, 30, 31]),
    )


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_dedup_tie_break_is_independent_of_input_order(spark, sources):
    input_df = create_small_df(
        spark,
        [(1, "same", source) for source in sources],
        "doc_id bigint, text string, source string",
    )
    deduped_df = drop_near_duplicates(
        input_df.selectExpr("*", "map('from', source) as notes")
    )
    assert deduped_df.collect() == [(1, "same", "a", {"from": "a"})]


def test_dedup_shuffles_texts_once(spark, capsys):
    input_df = materialize(documents(spark, [(1, "a"), (2, "a")]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(input_df).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "ShuffledHashJoin" in plan


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    rows = read_table_rows("sf0.001", "documents", "doc_id", "text")
    assert_same_rows(
        simhash_dedup(spark, data_dir("sf0.001")).collect(), brute_force_clusters(rows)
    )
