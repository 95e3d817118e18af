"""Exact product co-occurrence counts that avoid a quadratic blowup on any single large basket.

A basket is the set of products with a positive quantity in an order. Ordinary baskets are exploded into
pairs within their partition, with a bounded fan-out per line, and the counts are partially aggregated before
the shuffle. Bulk orders are never exploded. Products that appear in exactly the same bulk orders form an
equivalence class called a *lot*. Overlaps are counted between lots, and each product pair looks up the
overlap of its two lots. One order with a million products is a single lot.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_columns
from tillhouse.operators.joins import skew_aware_join, star_join
from tillhouse.storage.scratch import materialize
from tillhouse.tables import LINE_KEY

BULK_ORDER_LINES = 256
PAIR_COLUMNS = ("product_a", "product_b")
BULK_ITEM_COLUMNS = ("order_key", "product_key")


class Baskets:
    """Order baskets, split by line count into ordinary and bulk orders.

    ``ordinary`` has one sorted ``items`` array per basket. ``bulk`` has one row per order and product, or is
    None if there are no bulk orders.
    """

    def __init__(self, order_rows: DataFrame, bulk_order_lines: int = BULK_ORDER_LINES):
        purchases = order_rows.filter("product_key is not null and quantity > 0")
        lines = materialize(purchases.select(*LINE_KEY, "product_key"))
        bulk_order_keys = (
            lines.groupBy("order_key")
            .count()
            .filter(f"count > {bulk_order_lines}")
            .select("order_key")
        )
        self.bulk: DataFrame | None = None
        if not bulk_order_keys.isEmpty():
            bulk_order_keys = materialize(bulk_order_keys)
            bulk_lines = skew_aware_join(
                lines, bulk_order_keys, "order_key", LINE_KEY, "left_semi"
            )
            self.bulk = materialize(bulk_lines.select(*BULK_ITEM_COLUMNS).distinct())
            lines = skew_aware_join(
                lines, bulk_order_keys, "order_key", LINE_KEY, "left_anti"
            )
        items = lines.groupBy("order_key").agg(
            *named_columns(items="sort_array(collect_set(product_key))")
        )
        self.ordinary = materialize(items.select("items"))

    def count(self) -> int:
        bulk_order_count = (
            0 if self.bulk is None else self.bulk.select("order_key").distinct().count()
        )
        return self.ordinary.count() + bulk_order_count

    def product_counts(self) -> DataFrame:
        """Return the number of ``baskets`` containing each product."""
        items = self.ordinary.selectExpr("explode(items) as product_key")
        if self.bulk is not None:
            items = items.unionByName(self.bulk.select("product_key"))
        return items.groupBy("product_key").agg(*named_columns(baskets="count(*)"))

    def ordinary_pairs(self) -> DataFrame:
        """Return pairs that share an ordinary basket, with their ``ordinary_orders`` and ``bulk_orders`` counts."""
        pairs = (
            self.ordinary.selectExpr("items", "posexplode(items) as (place, product_a)")
            .selectExpr(
                "product_a",
                "explode(slice(items, place + 2, size(items))) as product_b",
            )
            .groupBy(*PAIR_COLUMNS)
            .agg(*named_columns(ordinary_orders="count(*)"))
        )
        if self.bulk is None:
            return pairs.selectExpr("*", "0L as bulk_orders")
        lot_lookups = {
            f"product_{side}": self.lots.toDF(f"product_{side}", f"lot_{side}")
            for side in "ab"
        }
        return skew_aware_join(
            star_join(pairs, lot_lookups, PAIR_COLUMNS, "left"),
            self.overlaps,
            ["lot_a", "lot_b"],
            PAIR_COLUMNS,
            "left",
        ).selectExpr(
            *PAIR_COLUMNS, "ordinary_orders", "coalesce(bulk_orders, 0) as bulk_orders"
        )

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return pairs that share at least ``min_orders`` baskets, lower key first, with their ``pair_orders`` count."""
        pairs = self.ordinary_pairs().selectExpr(
            *PAIR_COLUMNS, "ordinary_orders + bulk_orders as pair_orders"
        )
        pairs = pairs.filter(f"pair_orders >= {min_orders}")
        if self.bulk is None:
            return pairs
        # Expand only lot pairs that meet the threshold on bulk orders alone, so every generated pair is frequent.
        frequent_overlaps = self.overlaps.filter(f"bulk_orders >= {min_orders}")
        left_expanded = skew_aware_join(
            self.lots.toDF("product_a", "lot_a"),
            frequent_overlaps,
            "lot_a",
            ["product_a"],
        )
        expanded_pairs = skew_aware_join(
            _repartition_for_fanout(left_expanded),
            self.lots.toDF("product_b", "lot_b"),
            "lot_b",
            ["product_a"],
        )
        bulk_pairs = expanded_pairs.filter("product_a < product_b").selectExpr(
            *PAIR_COLUMNS, "bulk_orders as pair_orders"
        )
        return (
            pairs.unionByName(bulk_pairs)
            .groupBy(*PAIR_COLUMNS)
            .agg(*named_columns(pair_orders="max(pair_orders)"))
        )

    @cached_property
    def lots(self) -> DataFrame:
        """Each bulk product's ``lot``: a 128-bit fingerprint of its bulk order keys, which avoids collecting them."""
        fingerprint_expr = "struct(sum(decimal(0) + xxhash64(order_key)), bit_xor(xxhash64(order_key, order_key)))"
        return materialize(
            self.bulk.groupBy("product_key").agg(*named_columns(lot=fingerprint_expr))
        )

    @cached_property
    def overlaps(self) -> DataFrame:
        """The number of ``bulk_orders`` shared by ``lot_a`` and ``lot_b``, including both directions and self-pairs.

        The cost per order is quadratic in its lot count and is distributed across all tasks. The lot count
        approaches the order's product count only when many different bulk orders overlap.
        """
        order_lots = (
            skew_aware_join(self.bulk, self.lots, "product_key", BULK_ITEM_COLUMNS)
            .select("order_key", "lot")
            .distinct()
        )
        order_lots = materialize(order_lots)
        lot_pairs = skew_aware_join(
            _repartition_for_fanout(order_lots.toDF("order_key", "lot_a")),
            order_lots.toDF("order_key", "lot_b"),
            "order_key",
            ["lot_a"],
        )
        return materialize(
            lot_pairs.groupBy("lot_a", "lot_b").agg(
                *named_columns(bulk_orders="count(*)")
            )
        )


def _repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition before a fan-out join, since Spark would otherwise process the small input in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)
