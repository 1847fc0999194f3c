"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tillwise.llm.groups import checkpoint_and_free_shuffles, with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Edges connect columns ``a`` and ``b``. The number of iterations grows with the logarithm of a
    component's size, not with its diameter, and a node's neighbours are never gathered in one task.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = checkpoint_and_free_shuffles(
        oriented_edges.filter("node != root").distinct()
    )
    while not _has_converged(edges):
        edges = checkpoint_and_free_shuffles(_small_star(_large_star(edges)))
    return edges


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run a task-local union-find over the index pairs ``a``, ``b`` and return the new roots."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["centre"], "neighbour", least=(F.min, "neighbour")
    )
    larger_neighbours = edges_with_min.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], "root", least=(F.min, "root")
    )
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    degrees = endpoints.groupBy("id").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("edges")
    )
    return degrees.filter("is_leaf AND edges > 1").isEmpty()
