"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.operators.partitioning import lookup_join
from sensepick.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the links (a, b) to its `root`, the smallest node in its component.

    Root nodes have no output row. In each iteration, a node's smallest neighbour is its parent. The
    edge to the parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints (Liu and Tarjan, 2019). This adds no edges, and each component converges to a star in
    roughly O(log size) iterations. Each iteration pre-aggregates by node and is materialized.
    """
    edges = _materialize_oriented_edges(links)
    while not (
        parents := materialize(_find_unconverged_parents(edges), "parents")
    ).isEmpty():
        for endpoint, other_endpoint in (("node", "root"), ("root", "node")):
            parent_lookup = parents.toDF(endpoint, f"{endpoint}_parent")
            edges = lookup_join(
                edges, parent_lookup, endpoint, "left", row_id=other_endpoint
            )
        relink_exprs = (
            "if(node_parent < root, node_parent, node) AS a",
            "coalesce(root_parent, root) AS b",
        )
        edges = _materialize_oriented_edges(edges.selectExpr(*relink_exprs))
    return edges


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory within a task."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _materialize_oriented_edges(links: DataFrame) -> DataFrame:
    edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return materialize(edges.distinct(), "edges")


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each node that is neither a star's centre nor its leaf."""
    adjacency = edges.selectExpr("stack(2, node, root, root, node) AS (id, neighbour)")
    nodes = adjacency.groupBy("id").agg(
        F.min("neighbour").alias("parent"), F.count("*").alias("degree")
    )
    return nodes.where("parent < id AND degree > 1").select("id", "parent")
