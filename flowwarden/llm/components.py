"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    input_edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``(id, component)`` from ``(id, other)`` edges, where the component is the minimum reachable id.

    The output omits each component's minimum id. Each iteration sets every node's parent to its smallest
    neighbour, reattaches the other edges to the parents, and shortcuts to grandparents (Liu and Tarjan, 2019),
    so even a chain converges in O(log n) iterations. ``checkpoint`` writes a DataFrame and truncates its lineage.
    Minima are aggregated map-side, and adaptive query execution splits the skewed joins of large components.
    """
    edges = checkpoint(_orient_edges(input_edges))
    while True:
        parents = checkpoint(edges.groupBy("id").agg(F.min("other").alias("parent")))
        grandparent = F.coalesce("parent_of_other", "other")
        is_tree_edge = F.col("other") == F.col("parent")
        updated_edges = (
            edges.join(parents, "id")
            .join(parents.toDF("other", "parent_of_other"), "other", "left")
            .select(
                F.when(is_tree_edge, F.col("id"))
                .otherwise(F.col("parent"))
                .alias("id"),
                grandparent.alias("other"),
                (~is_tree_edge | F.col("parent_of_other").isNotNull()).alias(
                    "has_moved"
                ),
            )
        )
        edges = checkpoint(_orient_edges(updated_edges, "has_moved"))
        if edges.filter("has_moved").isEmpty():
            return edges.selectExpr("id", "other AS component")


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Orient each edge from the larger id to the smaller, dropping self-loops and duplicate rows."""
    endpoints = [
        F.greatest("id", "other").alias("id"),
        F.least("id", "other").alias("other"),
    ]
    return (
        edges.filter(F.col("id") != F.col("other"))
        .select(*endpoints, *extra_columns)
        .distinct()
    )
