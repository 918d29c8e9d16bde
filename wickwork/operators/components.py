"""Connected components of a graph represented as an edge list.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which converges in few iterations even on long chains. Every step is
an aggregation or a join, so no task has to hold a whole component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from wickwork.sources.workspace import materialize


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its minimum node."""
    current_edges = materialize(_normalise_edges(edges, source, target))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    roots = current_edges.selectExpr("lesser AS node", "lesser AS component").distinct()
    return current_edges.selectExpr("greater AS node", "lesser AS component").union(
        roots
    )


def _normalise_edges(edges: DataFrame, source: str, target: str) -> DataFrame:
    endpoints = (
        f"greatest({source}, {target}) AS greater",
        f"least({source}, {target}) AS lesser",
    )
    return edges.filter(f"{source} != {target}").selectExpr(*endpoints).distinct()


def _with_min_neighbour(edges: DataFrame, node_column: str) -> DataFrame:
    """Add ``least``, the minimum of the node in ``node_column`` and all its neighbours."""
    # The rebalance hint forces a new shuffle on this side of the join, which lets AQE split the
    # skewed partitions of high-degree nodes.
    min_neighbours = edges.groupBy(col("greater").alias(node_column)).agg(
        F.min("lesser").alias("least")
    )
    joined = edges.join(min_neighbours.hint("rebalance"), node_column, "left")
    return joined.withColumn("least", coalesce("least", node_column))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _normalise_edges(_with_min_neighbour(edges, "lesser"), "greater", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    endpoints = _with_min_neighbour(edges, "greater").selectExpr(
        "explode(array(greater, lesser)) AS node", "least"
    )
    return _normalise_edges(endpoints, "node", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, greater, true, lesser, false) AS (node, is_greater)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_greater) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
