"""Connected components, computed locally with NumPy or distributed with the large-star/small-star algorithm."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tideline.llm.groups import join_summary, summarize
from tideline.storage import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Given (``node``, ``other``) edges, return each non-root ``node`` with its component's smallest id as ``root``.

    Large-star and small-star steps (Kiveris et al., 2014) never increase the edge count, and turn every
    component into a star in a number of iterations roughly logarithmic in its size. Each iteration is
    materialized to shared storage. Duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    directed_edges = df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    ).filter("node > root")
    edges = materialize(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_component_roots(
    node_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's component, given edges between rows ``src[i]`` and ``dst[i]``."""
    root = np.arange(len(node_ids))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    min_ids = node_ids.copy()
    np.minimum.at(min_ids, root, node_ids)
    return min_ids[root]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    symmetric = edges.union(edges.select("root", "node"))
    min_neighbors = summarize(
        symmetric, ["root"], "node", F.min("node").alias("smallest")
    ).filter("smallest < root")
    return (
        join_summary(edges, min_neighbors, ["root"], "node")
        .selectExpr("node", "nvl(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = summarize(edges, ["node"], "root", F.min("root").alias("smallest"))
    joined = join_summary(edges, min_neighbors, ["node"], "root")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .count()
        == 0
    )
