"""Connected components of a graph too large for one machine.

Large-star and small-star steps alternate until every component is a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of edges never
grows, and even a long chain takes only a logarithmic number of iterations in practice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.groups import SaltedGroups
from forecourt.runtime import materialize


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    return SaltedGroups(edges, ["node"], "other").with_aggregates(
        F.min("other").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    return (
        _with_smallest_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "least(node, smallest) AS other")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    return (
        _with_smallest_neighbour(edges)
        .selectExpr("if(other = smallest, node, other) AS node", "smallest AS other")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_larger)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(is_larger) AND count(*) > 1 AS tangled")
    )
    return not node_flags.filter("tangled").count()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between ``node`` and ``other``.

    A component's id is its smallest node, which is omitted from the output rows. Duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    larger_first = ["greatest(node, other) AS node", "least(node, other) AS other"]
    edges = materialize(
        edges.filter("node != other").selectExpr(*larger_first).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")
