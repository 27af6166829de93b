"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize, release


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum node, ``root``.

    Root nodes get no row of their own. Alternates the large-star and small-star steps of Kiveris et
    al. (2014), so a chain of n edges converges in O(log n) iterations rather than n.
    """
    node_cols = edge_list.columns
    directed = edge_list.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = materialize(directed.filter("node != root").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, min_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, _get_min_roots(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter("end = 0 AND edges > 1").isEmpty()
