"""Tests that the separate code path for bulk orders gives the same results as the regular one."""

from __future__ import annotations

import pytest

from tests.support import query_duckdb, assert_same_rows
from tillhouse.baskets.centrality import copurchase_rank
from tillhouse.baskets.cooccurrence import Baskets
from tillhouse.baskets.itemsets import MIN_ORDERS, find_frequent_itemsets, pair_affinity
from tillhouse.inputs import read_current_rows


@pytest.fixture(scope="module")
def order_rows(spark, messy_dir):
    return read_current_rows(spark, messy_dir, "order_rows")[0]


@pytest.fixture(scope="module", params=[0, 2], ids=["all bulk", "some bulk"])
def baskets(request, order_rows) -> Baskets:
    return Baskets(order_rows, bulk_order_lines=request.param)


def test_pair_affinity(baskets, messy_dir):
    expected = query_duckdb(messy_dir, "from product_pair_affinity")
    assert expected and baskets.bulk is not None
    assert_same_rows(pair_affinity(baskets).collect(), expected)


def test_frequent_itemsets(baskets, messy_dir):
    actual_df = find_frequent_itemsets(baskets, MIN_ORDERS).selectExpr(
        "array_join(products, ',')", "order_count"
    )
    assert_same_rows(
        actual_df.collect(),
        query_duckdb(
            messy_dir, "select product_keys, order_count from frequent_product_sets"
        ),
    )


def test_centrality(baskets, order_rows):
    expected = copurchase_rank(Baskets(order_rows), iterations=3).collect()
    assert_same_rows(copurchase_rank(baskets, iterations=3).collect(), expected)
    assert sum(product.centrality for product in expected) == pytest.approx(1)


def test_bulk_order_is_counted_without_materializing_billions_of_pairs(spark):
    size = 100_000
    bulk_order_df = spark.range(size).selectExpr("0L as order_key", "id as product_key")
    small_orders_df = spark.range(8).selectExpr(
        "1 + id div 4 as order_key", "id % 4 as product_key"
    )
    baskets = Baskets(
        bulk_order_df.union(small_orders_df).selectExpr(
            "*", "int(product_key) as line_number", "1 as quantity"
        )
    )

    assert [
        row.order_count for row in find_frequent_itemsets(baskets, 3).collect()
    ] == [3] * (6 + 4 + 1)
    ranked_df = copurchase_rank(baskets, iterations=1)
    assert_same_rows(
        ranked_df.groupBy("partner_count", "strength").count().collect(),
        [(size - 1, size - 1, size - 4), (size - 1, size - 1 + 2 * 3, 4)],
    )
