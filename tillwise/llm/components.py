"""Connected components of any graph, by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import salted_join
from tillwise.sources.storage import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the (``node``, ``root``) edges to its component's minimum node, which itself gets no row.

    Adjacency lists are never collected: minima are aggregated and joined back, with salting for high-degree nodes.
    Each iteration is checkpointed, and a component of n nodes takes O(log^2 n) iterations.
    """
    oriented = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = truncate_lineage(oriented.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = truncate_lineage(_compress_paths(truncate_lineage(_merge_roots(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Attach each node and its other roots to the node's minimum root."""
    joined = salted_join(edges, _min_root_per_node(edges), ["node"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Attach each node to the minimum root of its current root, if there is one."""
    joined = salted_join(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, hangs)")
    degrees = endpoints.groupBy("id").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("n_links")
    )
    return degrees.filter("hangs = 1 AND n_links > 1").isEmpty()
