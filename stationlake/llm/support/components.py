"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.sql import named_columns
from stationlake.llm.support.crowds import salted_join
from stationlake.llm.support.phases import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour."""
    endpoints = edges.selectExpr("explode(array(node, lesser)) AS hub", "lesser")
    return (
        endpoints.groupBy("hub")
        .agg(*named_columns(least="min(lesser)", group_size="count(*)"))
        .filter("least < hub")
    )


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = edges.selectExpr("lesser AS hub", "node")
    joined = salted_join(neighbours, hubs, ["hub"], "node", "left")
    return joined.selectExpr("node", "coalesce(least, hub) AS lesser").distinct()


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_join(
        edges.selectExpr("node AS hub", "lesser"), hubs, ["hub"], "lesser", "left"
    )
    return joined.selectExpr(
        "if(lesser > least, lesser, hub) AS node", "coalesce(least, lesser) AS lesser"
    ).distinct()


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the minimum id in its ``component``, omitting that root node.

    ``node_pairs`` has two columns of node ids. Edges are rewired until every component is a star.
    The number of iterations grows only with the logarithm of the component size.
    """
    edges = materialize(
        node_pairs.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS lesser")
        .distinct()
    )
    while True:
        for star_step in (_small_star, _large_star):
            # In a star, every node except the root has degree 1.
            hubs = materialize(_min_neighbours(edges).filter("group_size > 1"))
            if hubs.isEmpty():
                return edges.toDF("node", "component")
            edges = materialize(star_step(edges, hubs))
