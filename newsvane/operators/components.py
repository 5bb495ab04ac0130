"""Connected components of a graph of any size and diameter.

Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014). The edge count never grows, and a chain of n nodes converges in about log n
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from newsvane.operators.skew import join_salted
from newsvane.storage.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its minimum node.

    ``edges`` contains ``(node, parent)`` with ``parent < node``. Each step aggregates a node's
    neighbours and joins the result back with a salted join, so a high-degree node cannot overload
    a single task. Edges are materialized after each step to truncate the lineage.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return edges.selectExpr("node", "parent AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    not_converged = expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Large-star: replace each edge's parent with that parent's minimum parent, if any."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        join_salted(edges, grandparents, "parent", "left")
        .selectExpr("node", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Small-star: connect each node and its other parents to its minimum parent."""
    return (
        join_salted(edges, _min_parents(edges), "node")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )
