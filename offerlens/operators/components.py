"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count grows with the logarithm of a component's size rather than with its diameter, and
the edge count never grows. No step collects a node's neighbours in one task: the edges of a
high-degree node, such as the root of a large component, are salted by their other endpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from offerlens.operators.joins import lookup_join
from offerlens.session import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node id, `root`. Roots themselves are excluded.

    `raw_edges` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    edges = materialize(
        raw_edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour, `least`, per source node. Edges point from larger to smaller."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, or to itself if smaller.

    A high-degree node's edges may all become identical, so each keeps its previous endpoint in
    `lot` for salting.
    """
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, min_neighbours, ["neighbour"], "left", spread_by="node")
    return joined.selectExpr(
        "node", "coalesce(least, neighbour) AS neighbour", "neighbour AS lot"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _find_min_neighbours(edges), ["node"], spread_by="lot")
        .selectExpr(
            "IF(neighbour = least, node, neighbour) AS node", "least AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (id, points)"
    )
    degrees = endpoints.groupBy("id").agg(
        expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
