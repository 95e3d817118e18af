from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir
from tillhouse.llm.queries import minimax_sharding
from tillhouse.llm.sharding import (
    assign_shards,
    document_size,
    text_group,
    write_shards,
)
from tillhouse.storage.frames import create_small_df


def brute_force_minimax_shard_size(sizes, num_shards):
    @cache
    def minimax_size(start, remaining_shards):
        if remaining_shards == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), minimax_size(end, remaining_shards - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return minimax_size(0, num_shards)


def assert_optimal(rows, num_shards):
    """Assert that the assignment is valid and minimizes the largest shard. Rows are (order, group, size, shard, slot)."""
    group_sizes = Counter()
    shard_by_group = {}
    shard_sizes = Counter()
    slots_by_group = defaultdict(list)
    for _, group, size, shard, slot in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[4])
    ):
        group_sizes[group] += size
        shard_sizes[shard] += size
        slots_by_group[group].append(slot)
        assert (
            shard_by_group.setdefault(group, shard) == shard and 0 <= shard < num_shards
        )
    assert list(shard_by_group.values()) == sorted(shard_by_group.values())
    for shard in shard_sizes:
        shard_slots = [
            slot
            for group in shard_by_group
            if shard_by_group[group] == shard
            for slot in slots_by_group[group]
        ]
        assert shard_slots == list(range(len(shard_slots)))
    assert max(shard_sizes.values()) == brute_force_minimax_shard_size(
        tuple(group_sizes.values()), num_shards
    )


@pytest.mark.parametrize(
    ("shards", "groups", "largest"),
    [(1, 5, 9), (3, 40, 10**9), (4, 2, 5), (10, 30, 100)],
)
def test_minimizes_max_shard_size(spark, shards, groups, largest):
    rng = Random(shards)
    rows = [
        (n, 0 if n % 3 == 1 else rng.randrange(groups), rng.randint(0, largest))
        for n in range(60)
    ]
    input_df = create_small_df(spark, rows, "id int, kind int, weight bigint")
    assert_optimal(
        assign_shards(
            input_df, shards, col("weight"), col("kind"), col("id")
        ).collect(),
        shards,
    )


def test_assigns_slot_to_each_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "long " * 100_000),
        (21, "twice"),
        (21, "twice"),
        (None, "no id"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "shard", "slot")
    sharded_df = assign_shards(
        input_df, 3, document_size(), text_group(), col("doc_id")
    )
    actual = sharded_df.collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows([(row.doc_id, row.text) for row in actual], rows)
    assert_optimal(
        [
            (r.doc_id, r.text or "", len((r.text or "").encode()) + 1, r.shard, r.slot)
            for r in actual
        ],
        3,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, []), 8, document_size(), text_group(), col("doc_id")
        ).collect()
        == []
    )


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, f"text {n % 6}") for n in range(12)]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 2)
    actual = (
        spark.read.parquet(str(tmp_path / "out"))
        .select("doc_id", "text", "shard")
        .collect()
    )
    assert_same_rows(actual, [(n, text, n % 6 // 3) for n, text in rows])


def test_query_is_optimal_on_sample_table(spark):
    texts = dict(read_table_rows("sf0.001", "documents", "doc_id", "text"))
    actual = minimax_sharding(spark, data_dir("sf0.001")).collect()
    assert {row.doc_id: row.size for row in actual} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}
    assert_optimal(
        [
            (row.doc_id, texts[row.doc_id], row.size, row.shard, row.slot)
            for row in actual
        ],
        8,
    )
