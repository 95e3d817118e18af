"""Weighted PageRank on the product co-purchase graph, where edge weights are shared basket counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets.cooccurrence import BULK_ITEM_COLUMNS, Baskets
from tillhouse.functions.sql import named_columns
from tillhouse.inputs import read_current_rows
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.frames import union_by_name
from tillhouse.storage.scratch import materialize

ITERATIONS = 20
DAMPING = 0.85
CHECKPOINT_INTERVAL = 5
# The target is a product key, or a bulk order key when is_pool is true.
TARGET_COLUMNS = ("target", "is_pool")


def copurchase_rank(baskets: Baskets, iterations: int = ITERATIONS) -> DataFrame:
    """Compute the degree, strength and PageRank centrality of every product with at least one neighbor.

    Ordinary baskets become edges between products. Each bulk order becomes an intermediate node (a pool)
    instead: every member contributes once and receives the other members' contributions, which gives the
    same sums without enumerating the order's pairs.
    """
    edges = materialize(
        baskets.ordinary_pairs().selectExpr(
            "stack(2, product_a, product_b, product_b, product_a) as (product_key, partner)",
            "ordinary_orders",
            "bulk_orders",
        )
    )
    vertices = materialize(_compute_degree_and_strength(baskets, edges))
    vertex_count = max(vertices.count(), 1)
    transitions = skew_aware_join(
        _build_transitions(baskets, edges),
        vertices.select("product_key", "strength"),
        "product_key",
        TARGET_COLUMNS,
    )
    transitions = transitions.selectExpr(
        "product_key", *TARGET_COLUMNS, "weight / strength as share"
    )

    ranks = vertices.selectExpr("product_key", f"1D / {vertex_count} as centrality")
    for iteration in range(1, iterations + 1):
        # A product's targets and a pool's members are distinct products, so catalog size bounds the rows per join key.
        contributions = transitions.join(
            ranks.hint("shuffle_hash"), "product_key"
        ).selectExpr(*TARGET_COLUMNS, "share * centrality as flow")
        incoming = (
            contributions
            if baskets.bulk is None
            else _distribute_pool_totals(contributions, baskets.bulk)
        )
        ranks = incoming.groupBy(*named_columns(product_key="target")).agg(
            *named_columns(
                centrality=f"(1 - {DAMPING}) / double({vertex_count}) + {DAMPING}D * sum(flow)"
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
    return vertices.join(ranks, "product_key")


def _compute_degree_and_strength(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Compute each product's degree (``partner_count``) and weighted degree (``strength``).

    A neighbor found in both bulk and ordinary orders adds to the degree once, on the bulk side.
    """
    partial_counts = [
        edges.selectExpr(
            "product_key",
            "bigint(bulk_orders = 0) as partners",
            "ordinary_orders as weight",
        )
    ]
    if baskets.bulk is not None:
        order_sizes = baskets.bulk.groupBy("order_key").count()
        items_with_order_size = skew_aware_join(
            baskets.bulk, order_sizes, "order_key", BULK_ITEM_COLUMNS
        )
        partial_counts.append(
            items_with_order_size.selectExpr(
                "product_key", "0L as partners", "count - 1 as weight"
            )
        )

        lot_sizes = baskets.lots.groupBy(*named_columns(lot_b="lot")).count()
        lot_degrees = skew_aware_join(
            baskets.overlaps, lot_sizes, "lot_b", ["lot_a"]
        ).groupBy(*named_columns(lot="lot_a"))
        lot_degrees = lot_degrees.agg(*named_columns(partners="sum(count) - 1"))
        bulk_degrees = skew_aware_join(
            baskets.lots, lot_degrees, "lot", ["product_key"]
        )
        partial_counts.append(
            bulk_degrees.selectExpr("product_key", "partners", "0L as weight")
        )
    totals = (
        union_by_name(partial_counts)
        .groupBy("product_key")
        .agg(*named_columns(partner_count="sum(partners)", strength="sum(weight)"))
    )
    return totals.filter("strength > 0")


def _build_transitions(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Build each product's weighted outgoing edges.

    A pool sends its total to every member, so a negative self-loop cancels each member's own contribution.
    """
    transitions = [
        edges.selectExpr(
            "product_key",
            "partner as target",
            "false as is_pool",
            "ordinary_orders as weight",
        )
    ]
    if baskets.bulk is not None:
        self_loops = baskets.bulk.groupBy("product_key").agg(
            *named_columns(weight="-count(*)")
        )
        transitions.append(
            baskets.bulk.selectExpr(
                "product_key", "order_key as target", "true as is_pool", "1L as weight"
            )
        )
        transitions.append(
            self_loops.selectExpr("*", "product_key as target", "false as is_pool")
        )
    return union_by_name(transitions)


def _distribute_pool_totals(
    contributions: DataFrame, bulk_items: DataFrame
) -> DataFrame:
    """Sum contributions by target and propagate each pool's total to all of its member products."""
    totals = contributions.groupBy(*TARGET_COLUMNS).agg(
        *named_columns(flow="sum(flow)")
    )
    members = bulk_items.selectExpr(
        "order_key as target", "true as is_pool", "product_key as member"
    )
    return totals.join(members, list(TARGET_COLUMNS), "left").selectExpr(
        "coalesce(member, target) as target", "flow"
    )


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score products by co-purchase centrality to identify those that should stay in the assortment.

    ``strength`` sums the baskets that a product shares with each of its neighbors. Centralities sum to 1.
    """
    return copurchase_rank(Baskets(*read_current_rows(spark, source_dir, "order_rows")))
