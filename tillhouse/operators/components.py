"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and a path converges in a number of steps that is logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize, materialized


def build_shared_value_edges(node_values: DataFrame, having: str = "true") -> DataFrame:
    """Build an edge from each ``node`` to its ``parent``, the minimum node with the same ``value``.

    A value shared by n nodes yields n - 1 edges rather than all pairs, provided the group satisfies the aggregate
    condition ``having``. Other columns are passed through.
    """
    groups = node_values.groupBy("value").agg(
        *named_columns(
            parent="min(node)", _links=f"min(node) < max(node) and ({having})"
        )
    )
    parents = groups.filter("_links").drop("_links")
    return (
        skew_aware_join(node_values, parents, "value", ["node"])
        .filter("node > parent")
        .drop("value")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from a ``node`` to a smaller ``parent`` into one edge per node, to its component's minimum node."""
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        with materialized(_large_star(edges)) as large_star_edges:
            edges = materialize(_small_star(large_star_edges))
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (identified by its minimum node) and ``component_size``.

    ``edges`` must point from a ``node`` to a smaller ``parent``.
    """
    edges = contract_to_stars(edges)
    sizes = edges.groupBy("parent").agg(*named_columns(component_size="count(*) + 1"))
    assignments = nodes.join(edges, "node", "left").selectExpr(
        "node", "coalesce(parent, node) as parent"
    )
    return skew_aware_join(
        assignments, sizes, "parent", ["node"], "left", census=edges
    ).selectExpr(
        "node", "parent as component", "coalesce(component_size, 1) as component_size"
    )


def _with_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    min_parents = (
        edges.groupBy("node")
        .agg(*named_columns(_least="min(parent)"))
        .withColumnRenamed("node", join_key)
    )
    return skew_aware_join(edges, min_parents, join_key, ["node", "parent"], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    reparented = _with_min_parent(edges, "parent").selectExpr(
        "node", "coalesce(_least, parent) as parent"
    )
    return reparented.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and reconnect its other parents to that one."""
    reparented = _with_min_parent(edges, "node").selectExpr(
        "if(parent = _least, node, parent) as node", "_least as parent"
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        *named_columns(tangled="bool_or(has_parent) and count(*) > 1")
    )
    return node_flags.filter("tangled").isEmpty()
