"""Product pair affinity and frequent itemset mining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets.cooccurrence import BULK_ITEM_COLUMNS, PAIR_COLUMNS, Baskets
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows
from tillhouse.operators.joins import skew_aware_join, star_join
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize

MIN_ORDERS = 3
MIN_SUPPORT_DENOMINATOR = 1000
MAX_SET_SIZE = 4


def pair_affinity(baskets: Baskets, min_orders: int = MIN_ORDERS) -> DataFrame:
    total_baskets = baskets.count()
    product_counts = baskets.product_counts()
    count_lookups = {
        f"product_{side}": product_counts.toDF(f"product_{side}", f"baskets_{side}")
        for side in "ab"
    }
    return star_join(
        baskets.frequent_pairs(min_orders), count_lookups, PAIR_COLUMNS
    ).select(
        *PAIR_COLUMNS,
        "pair_orders",
        *named_columns(
            support=f"pair_orders / {total_baskets}",
            confidence_a_to_b="pair_orders / baskets_a",
            confidence_b_to_a="pair_orders / baskets_b",
            lift=f"double(pair_orders) * {total_baskets} / (double(baskets_a) * baskets_b)",
        ),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int, max_size: int = MAX_SET_SIZE
) -> DataFrame:
    """Return each frequent itemset of two or more items as a sorted ``products`` array with its ``order_count``.

    Itemsets grow level by level, one product at a time. An occurrence is a prefix (``stem``) found in a basket,
    with the subsequent ``items`` that extend it to a frequent itemset; only those generate candidates for the
    next level. FP-growth is avoided because it has no size limit and would enumerate every subset of a large
    basket that was ordered a few times.
    """
    pairs = baskets.frequent_pairs(min_orders)
    level = materialize(
        pairs.selectExpr(
            "array(product_a) as stem", "product_b as last", "pair_orders as count"
        )
    )
    levels = [level]

    transactions = baskets.ordinary
    if baskets.bulk is not None:
        # Only products in frequent pairs matter, and the support threshold bounds how many there can be.
        frequent_products = level.selectExpr(
            "explode(array_append(stem, last)) as product_key"
        ).distinct()
        bulk_items_by_order = skew_aware_join(
            baskets.bulk,
            frequent_products,
            "product_key",
            BULK_ITEM_COLUMNS,
            "left_semi",
        ).groupBy("order_key")
        transactions = transactions.union(
            bulk_items_by_order.agg(
                *named_columns(items="sort_array(collect_list(product_key))")
            ).select("items")
        )
    occurrences = transactions.selectExpr(
        "cast(array() as array<bigint>) as stem", "items"
    )

    for _ in range(3, max_size + 1):
        frequent_extensions = level.groupBy("stem").agg(
            *named_columns(endings="collect_list(last)")
        )
        extended_occurrences = (
            occurrences.filter("size(items) > 2")
            .selectExpr(
                "*", "posexplode(slice(items, 1, size(items) - 2)) as (place, item)"
            )
            .selectExpr(
                "array_append(stem, item) as stem",
                "slice(items, place + 2, size(items)) as items",
            )
        )
        occurrences = skew_aware_join(
            extended_occurrences, frequent_extensions, "stem", ["items"]
        ).selectExpr("stem", "array_intersect(items, endings) as items")
        candidates = occurrences.selectExpr(
            "*", "posexplode(items) as (place, item)"
        ).selectExpr(
            "array_append(stem, item) as stem",
            "explode(slice(items, place + 2, size(items))) as last",
        )
        level = materialize(
            candidates.groupBy("stem", "last").count().filter(f"count >= {min_orders}")
        )
        levels.append(level)
    return union_by_name(levels).selectExpr(
        "array_append(stem, last) as products", "count as order_count"
    )


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute support, confidence and lift for every product pair that shares at least three baskets.

    Support is the fraction of all baskets containing the pair, and confidence is the fraction of one product's
    baskets containing it. A lift above 1 means the products co-occur more often than expected by chance.
    """
    return pair_affinity(Baskets(*read_current_rows(spark, source_dir, "order_rows")))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return itemsets of two to four products that appear in at least three baskets and have at least 0.1% support.

    ``product_keys`` lists an itemset's keys in ascending order, and ``support`` is its fraction of all baskets.
    """
    baskets = Baskets(*read_current_rows(spark, source_dir, "order_rows"))
    total_baskets = baskets.count()
    return find_frequent_itemsets(
        baskets, max(MIN_ORDERS, -(-total_baskets // MIN_SUPPORT_DENOMINATOR))
    ).selectExpr(
        "array_join(products, ',') as product_keys",
        "size(products) as set_size",
        "order_count",
        f"order_count / {total_baskets} as support",
    )
