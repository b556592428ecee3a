"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each block of edges is first contracted to stars within its task. The number of iterations needed to merge
stars across blocks is logarithmic in the number of nodes, regardless of path length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.skew import salted_join
from tilth.sources.storage import checkpoint

BLOCK_EDGES = 500_000


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(
        F.least(F.min("root"), F.col("node")).alias("least")
    )
    return salted_join(edges, min_neighbors, "node", salt="root", how="inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    return (
        _with_min_neighbor(symmetric_edges)
        .where("root > node")
        .selectExpr("root AS node", "least AS root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return _with_min_neighbor(edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf attached to exactly one root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, hangs)").groupBy(
        "node"
    )
    return (
        endpoints.agg(F.expr("sum(hangs) > 0 AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of linked nodes in place, so ``root`` maps each node to the smallest in its component."""
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    ids, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(ids))
    union_components(root, *endpoints.reshape(2, -1))
    ids, non_roots = pa.array(ids, edges["node"].type), np.flatnonzero(
        root != np.arange(len(ids))
    )
    return pa.table({"node": ids.take(non_roots), "root": ids.take(root[non_roots])})


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the minimum ID in its component as ``root``.

    Root nodes do not get a row of their own.
    """
    canonical_edges = (
        edge_list.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = checkpoint(canonical_edges.distinct())
    num_blocks = max(1, math.ceil(edges.count() / BLOCK_EDGES))
    bucketed_edges = edges.withColumn(
        "block", F.pmod(F.hash("node", "root"), num_blocks)
    )
    edges = bucketed_edges.groupBy("block").applyInArrow(
        _contract_to_stars, edges.schema.toNullable()
    )
    if num_blocks > 1:
        edges = checkpoint(edges.distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(
                _small_star(checkpoint(_large_star(edges).distinct())).distinct()
            )
    return edges
