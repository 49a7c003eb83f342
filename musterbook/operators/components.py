"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
no step collects a node's adjacency list, and even long paths converge in few passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.operators.joins import lookup_join
from musterbook.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` from undirected edges ``(a, b)``.

    The root is the minimum node of its component. Roots have no row of their own.
    """
    edges = materialize(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
    )
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(prev_edges)
    return edges.selectExpr("high AS node", "low AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1. Far cheaper than a pass."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").count() == 0


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _lowest_neighbours(edges), "high", how="inner")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )
