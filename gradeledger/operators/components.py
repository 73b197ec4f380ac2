"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeledger.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the minimum node of their component, given undirected edges `(node, neighbor)`.

    Return `(node, component)` for every connected node except each component's minimum. The number of iterations
    is logarithmic in the length of the longest path, and neighborhoods are only aggregated, never collected.
    """
    directed_edges = edges.selectExpr(
        "greatest(node, neighbor) AS node", "least(node, neighbor) AS neighbor"
    )
    directed_edges = checkpoint(directed_edges.filter("node <> neighbor").distinct())
    while not _is_forest_of_stars(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("neighbor", "component")


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return edges.join(
        edges.groupBy("node").agg(F.expr("min(least(node, neighbor)) AS least")), "node"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of its neighborhood, including the node itself."""
    symmetric_edges = edges.union(edges.select("neighbor", "node"))
    larger_neighbors = _with_min_neighbor(symmetric_edges).filter("neighbor > node")
    return larger_neighbors.selectExpr(
        "neighbor AS node", "least AS neighbor"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    new_edges = _with_min_neighbor(edges).selectExpr(
        "explode(array(node, neighbor)) AS moved", "least"
    )
    return new_edges.filter("moved <> least").toDF("node", "neighbor").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "posexplode(array(neighbor, node)) AS (points_down, member)"
    )
    return (
        endpoints.groupBy("member")
        .agg(F.expr("max(points_down) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
