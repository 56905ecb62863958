"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddtape.execution.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `id` and `root` (the smallest node in its component) for every non-root node.

    `edges` has two integer columns. Small-star and large-star steps alternate until every
    component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Each step is a partial aggregate and a join, so no task collects all the neighbours of a
    high-degree node.
    """
    endpoints = [edges[name] for name in edges.columns]
    links = edges.select(
        F.greatest(*endpoints).alias("id"), F.least(*endpoints).alias("root")
    )
    while True:
        links = materialize(links.filter("id != root").distinct())
        if _is_star_forest(links):
            return links
        links = _large_star(_small_star(links))


def _min_neighbours(links: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each `id`.

    Materialized because Spark cannot split skewed keys in a join fed directly by an aggregate.
    """
    return materialize(links.groupBy("id").agg(F.min("root").alias("least")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return links.join(_min_neighbours(links), "id").selectExpr(
        "IF(root = least, id, root) AS id", "least AS root"
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    parents = _min_neighbours(links).withColumnRenamed("id", "root")
    return links.join(parents, "root", "left").selectExpr(
        "id", "coalesce(least, root) AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    roles = links.selectExpr("stack(2, id, true, root, false) AS (node, is_leaf)")
    node_checks = roles.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(1) > 1 AS tangled")
    )
    return node_checks.filter("tangled").count() == 0


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. `roots[i]` stays the smallest index in i's set."""
    while len(left):
        left, right = roots[left], roots[right]
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
