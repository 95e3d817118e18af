from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pytest

from tests.llm.samples import (
    assert_query_matches_sql,
    embeddings,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir
from tillhouse.llm.learned_partitions import build_index, nearest_neighbours
from tillhouse.llm.queries import exact_top_k, learned_partition_search
from tillhouse.llm.router import balanced_partition, l2_normalize, build_knn_graph
from tillhouse.llm.top_k import SortedListIndex, highest_scores
from tillhouse.llm.vectors import VectorBlock

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf]),
    (None, [1.0, 1.0]),
]


def inner_product(a, b):
    return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(a, b), 0.0)


def quantized_product(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def brute_force_top_k(queries, candidates, k, score_fn):
    for query_id, query_vector in dict(queries).items():
        scored = sorted(
            (-score_fn(query_vector, candidate), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scored[:k], 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(32, 12))[rng.integers(32, size=count)] + 0.2 * rng.normal(
        size=(count, 12)
    )


@pytest.mark.parametrize(("block_rows", "magnitude"), [(4096, 1), (16, 1), (50, 10**6)])
def test_top_k_matches_brute_force_on_edge_cases(spark, block_rows, magnitude):
    vectors = np.random.default_rng(2).integers(-3, 4, size=(120, 4)) * magnitude / 300
    rows = [
        *enumerate(vectors.tolist()),
        (200, []),
        (201, [0.0] * 4),
        (202, [1.0, 2.0]),
        (5, vectors[5].tolist()),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *INVALID_VECTORS, (904, [1e300])]), "score", "rank"
    )
    actual = highest_scores(
        embeddings_df, embeddings_df, k=5, block_rows=block_rows
    ).collect()
    assert_same_rows(actual, brute_force_top_k(rows, rows, 5, quantized_product))


def test_scan_terminates_early_when_top_k_scores_dominate():
    vectors = np.random.default_rng(3).integers(0, 10, size=(1000, 6)).astype(float)
    vectors[[7, 70, 700]] += 100
    query = VectorBlock(np.array([-1]), np.ones((1, 6)))
    top_ids, scan_depths = SortedListIndex(
        VectorBlock(np.arange(1000), vectors)
    ).winners(query, 3)
    assert sorted(top_ids[0]) == [7, 70, 700] and scan_depths[0] < 1000


def test_top_k_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, exact_top_k, "embeddings")


@pytest.mark.parametrize("search", [highest_scores, nearest_neighbours])
@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0]), *INVALID_VECTORS]], ids=["none", "one"]
)
def test_returns_no_rows_without_candidates(spark, search, rows):
    assert search(embeddings(spark, rows), embeddings(spark, rows)).collect() == []


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (4, [0.1, 0.7, 0.3]),
        (2, [0.1, 0.7, 0.3]),
        (9, [0.1, 0.7, 0.3]),
        (1, [-1.0, 0.5]),
        (1, [-1.0, 0.5]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *INVALID_VECTORS, (7, [0.0, 0.0]), (8, [])]),
        "score",
        "rank",
    )
    assert sorted(
        map(tuple, nearest_neighbours(embeddings_df, embeddings_df).collect())
    ) == sorted(brute_force_top_k(rows, rows, 20, inner_product))


def test_graph_partitions_are_balanced_with_small_edge_cut():
    neighbours = build_knn_graph(l2_normalize(generate_clustered_vectors(1000)))
    partition_ids = balanced_partition(neighbours, 7, np.random.default_rng(0))
    assert np.ptp(np.bincount(partition_ids, minlength=7)) <= 2
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.2


def test_two_probes_meet_recall_target_on_clusters_with_many_duplicates(spark):
    vectors = l2_normalize(generate_clustered_vectors(1500))
    vectors[1::3] = vectors[1]
    rows = list(enumerate(vectors.tolist()))
    index = build_index(
        embeddings(spark, rows), partitions=8, sample_rows=900
    )._replace(block_rows=100)
    assert index.vectors.count() == len(rows)
    actual = index.search(embeddings(spark, rows[::25]), 10, probes=2).collect()
    assert recall(actual, brute_force_top_k(rows[::25], rows, 10, inner_product)) >= 0.9


def test_query_meets_recall_target_with_exact_scores(spark):
    rows = read_table_rows("sf0.1", "embeddings", "vec_id", "embedding")
    vectors = dict(rows)
    queries = [row for row in rows if row[0] % 20 == 0]
    actual = learned_partition_search(spark, data_dir("sf0.1")).collect()
    assert len(actual) == 20 * len(queries)
    assert all(
        row.score == inner_product(vectors[row.query_id], vectors[row.vec_id])
        for row in actual
    )
    assert recall(actual, brute_force_top_k(queries, rows, 20, inner_product)) >= 0.9
