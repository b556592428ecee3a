"""Density-based clustering: points connected through neighbors form a cluster, as in DBSCAN with minPts = 2.

Each point is replicated to every cell within the radius. A task counts neighbors and merges its points into local
clusters, so it emits one row per point rather than per pair. Only local clusters that share a point are
merged across tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.cells import (
    replicate_to_cells,
    assign_cells,
    cogroup_by_cell,
    partition_space,
)
from tilth.operators.components import connected_components, union_components
from tilth.operators.kdtree import (
    BoxTest,
    KdTree,
    group_rows_by_cell,
    ball_intersection_test,
)
from tilth.operators.passes import squared_distances, to_matrix
from tilth.operators.scaling import StandardizedPoints
from tilth.operators.skew import salted_join
from tilth.sources.storage import checkpoint

CELL_ROWS = 32_768
_LEAF_ROWS = 128
# Squared distances this close to the threshold are recomputed directly to avoid the matrix product's rounding error.
_TOLERANCE = 1e-6


def _radius_box_test(radius: float, points: np.ndarray) -> BoxTest:
    return ball_intersection_test(points, np.full(len(points), radius**2 + _TOLERANCE))


def _adjacency_matrix(
    queries: np.ndarray, references: np.ndarray, radius: float
) -> np.ndarray:
    sq_distances = squared_distances(
        queries - references[0], references - references[0]
    )
    adjacency = sq_distances < radius**2 - _TOLERANCE
    query_idx, ref_idx = np.nonzero(
        ~adjacency & (sq_distances <= radius**2 + _TOLERANCE)
    )
    adjacency[query_idx, ref_idx] = (
        np.linalg.norm(queries[query_idx] - references[ref_idx], axis=1) <= radius
    )
    return adjacency


def _query_leaf(
    queries: np.ndarray, references: np.ndarray, weights: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each query's neighbor count and first neighbor, and which reference points the queries connect.

    Distances are skipped for queries whose ball contains the leaf's bounding box, which keeps dense regions cheap.
    """
    max_offsets = np.maximum(
        queries - references.min(axis=0), references.max(axis=0) - queries
    )
    needs_distances = (
        np.einsum("ij,ij->i", max_offsets, max_offsets) >= radius**2 - _TOLERANCE
    )
    adjacency = _adjacency_matrix(queries[needs_distances], references, radius)
    neighbor_counts = np.full(len(queries), weights.sum())
    first_neighbor = np.zeros(len(queries), int)
    neighbor_counts[needs_distances], first_neighbor[needs_distances] = (
        adjacency @ weights,
        adjacency.argmax(axis=1),
    )
    connected, (query_idx, ref_idx) = np.zeros(
        (len(references), len(references)), bool
    ), np.nonzero(adjacency)
    connected[0] = not needs_distances.all()
    connected[first_neighbor[needs_distances][query_idx], ref_idx] = True
    return neighbor_counts, first_neighbor, connected


def _cluster_cell(radius: float, visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Return each point's count of ``residents`` within the radius (``in_reach``) and its local cluster's minimum ID."""
    queries = to_matrix(visitors["vector"])
    references = to_matrix(residents["vector"])
    weights = residents["copies"].to_numpy()
    all_ids = np.concatenate(
        [side["point"].to_numpy() for side in (visitors, residents)]
    )
    ids, nodes = np.unique(all_ids, return_inverse=True)
    root = np.arange(len(ids))
    total_counts = np.zeros(len(ids), np.int64)
    tree = KdTree.grow(references, _LEAF_ROWS)
    members = dict(group_rows_by_cell(tree.home(references)))
    query_idx, leaves = tree.reach(queries.shape, _radius_box_test(radius, queries))
    for leaf, rows in group_rows_by_cell(leaves, query_idx):
        query_nodes = nodes[rows]
        ref_nodes = nodes[len(queries) + members[leaf]]
        neighbor_counts, first_neighbor, connected = _query_leaf(
            queries[rows], references[members[leaf]], weights[members[leaf]], radius
        )
        total_counts[query_nodes] += neighbor_counts
        union_components(root, *ref_nodes[np.array(np.nonzero(connected))])
        union_components(
            root,
            query_nodes[neighbor_counts > 0],
            ref_nodes[first_neighbor[neighbor_counts > 0]],
        )
    ids = pa.array(ids, visitors["point"].type)
    return pa.table(
        {"point": ids, "local_cluster": ids.take(root), "in_reach": total_counts}
    )


def find_density_clusters(points: StandardizedPoints, radius: float) -> DataFrame:
    """Return each point's neighbor count within ``radius`` and its cluster's minimum ID and size (both null for noise)."""
    distinct_points = checkpoint(
        points.rows.groupBy("vector").agg(
            F.min("id").alias("point"), F.count("*").alias("copies")
        )
    )
    tree = partition_space(distinct_points, points.count, CELL_ROWS)
    id_type = distinct_points.schema["point"].dataType.simpleString()
    local_clusters = checkpoint(
        cogroup_by_cell(
            replicate_to_cells(
                distinct_points.drop("copies"), tree, partial(_radius_box_test, radius)
            ),
            assign_cells(distinct_points, tree),
            tree.cells,
            "point",
            partial(_cluster_cell, radius),
            f"point {id_type}, local_cluster {id_type}, in_reach bigint",
        )
    )
    point_summary = local_clusters.groupBy("point").agg(
        F.min("local_cluster").alias("node"), (F.sum("in_reach") - 1).alias("neighbors")
    )
    # Local clusters from different tasks that share a point belong to the same global cluster.
    roots = connected_components(
        local_clusters.join(point_summary, "point").select("node", "local_cluster")
    )
    skew_join = partial(salted_join, at_most=points.count)
    clustered = checkpoint(
        skew_join(
            distinct_points.join(point_summary, "point"), roots, "node", salt="point"
        ).select(
            "vector",
            "point",
            "copies",
            "neighbors",
            F.coalesce("root", "node").alias("cluster_id"),
        )
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.sum("copies").alias("cluster_size")
    )
    clustered_with_sizes = skew_join(
        clustered, cluster_sizes, "cluster_id", salt="point"
    )
    return skew_join(
        points.rows.select("id", "vector"), clustered_with_sizes, "vector", salt="id"
    ).selectExpr(
        "id",
        "neighbors",
        "if(neighbors > 0, cluster_id, NULL) AS cluster_id",
        "if(neighbors > 0, cluster_size, NULL) AS cluster_size",
    )
