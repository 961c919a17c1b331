"""Distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from wardcast.operators.joins import join_skew_aware
from wardcast.runtime import checkpoint_as_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``edge_list`` has two columns, one per endpoint. Edges are directed from the larger node to the smaller. Each
    iteration links a node to its grandparent, where a parent is the smallest neighbour, and moves its other edges to
    its parent. Path lengths halve, the edge count never grows, and adjacency lists are never materialized.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint_as_parquet(edges.filter("node > root").distinct(), "links")
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        root_parents = parents.select(
            col("node").alias("root"), col("lowest").alias("below")
        )
        joined = join_skew_aware(
            edges.select("node", "root"), parents, ["node"], spread_by="root"
        )
        joined = join_skew_aware(
            joined, root_parents, ["root"], "left", spread_by="node", counted=edges
        )
        src = expr("if(root = lowest, node, lowest)")
        dst = coalesce("below", "root")
        updated_edges = joined.groupBy(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        updated_edges = updated_edges.agg(
            expr("bool_or(root != lowest OR below IS NOT NULL) AS changed")
        )
        edges = checkpoint_as_parquet(updated_edges.filter("node > root"), "links")
        if edges.filter("changed").isEmpty():
            return edges.drop("changed")


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union ``src`` and ``dst`` within a task, updating ``roots`` in place to each component's smallest index."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
