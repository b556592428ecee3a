"""K-means that fits multiple initialisations and cluster counts in shared scans of the data.

Spark ML fits one initialisation at a time, so ten initialisations for nine values of k would scan the table about
two thousand times. Here all runs are seeded from one oversampled candidate pool, then perform Lloyd iterations
together over the full dataset until each has converged.

Most distance computations are skipped. The centres are periodically snapshotted as anchors, and each point caches its
nearest anchor and its margin to the second nearest. By the triangle inequality, an assignment cannot change while the
combined drift of its centre and any other is below that margin, so an iteration only updates the cached statistics
for the remaining, uncertain points. The cache depends only on the anchors, so a lost block is recomputed in one step.

Iterations run on an RDD of blocks because planning a query for each would cost more than executing it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions import vectors
from tilth.functions.draws import SEED
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.passes import (
    merge_over_blocks,
    repartition_if_small,
    squared_distances,
    sum_by_group,
    to_list_array,
    to_matrix,
)
from tilth.operators.scaling import StandardizedPoints
from tilth.operators.seeding import CandidatePool

NUM_INITS = 10
MAX_ITERATIONS = 300
# Refresh the anchors once this fraction of the assignments is uncertain.
MAX_UNCERTAIN_FRACTION = 0.25
# Per-task limits on cached assignments (one per point and run, six bytes each) and on points.
TASK_NOTES = 2**24
MAX_POINTS_PER_TASK = 2**20
_ROWS_PER_TASK = 16_384
# A squared centre shift below _EPSILON is rounding noise; a margin below _MIN_MARGIN is always uncertain.
_EPSILON = 1e-20
_MIN_MARGIN = 1e-4

# Centres of each active run, keyed by run ID.
CentresByRun = dict[int, np.ndarray]


class Clustering(NamedTuple):
    """Cluster centres and their inertia, the sum of squared distances from each point to its nearest centre."""

    centres: np.ndarray
    inertia: float


def _to_point_blocks(points: StandardizedPoints, runs: int = 1) -> RDD:
    """Convert points to an RDD of (keys, matrix) blocks, partitioned to fit cached assignments for ``runs`` runs."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            arrays = {
                "keys": batch["key"].to_numpy(),
                "matrix": to_matrix(batch["vector"]),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def deserialize_block(keys: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(keys, np.uint64)
        return keys, np.frombuffer(matrix).reshape(len(keys), -1)

    df = points.rows.select(F.xxhash64("id").alias("key"), "vector")
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        points.count * max(runs / TASK_NOTES, 1 / MAX_POINTS_PER_TASK) / num_cores
    )
    df = (
        df.repartition(tasks_per_core * num_cores)
        if tasks_per_core > 1
        else repartition_if_small(df, points.count, _ROWS_PER_TASK)
    )
    return df.mapInArrow(serialize_batches, "keys binary, matrix binary").rdd.map(
        lambda row: deserialize_block(*row)
    )


def _cluster_stats(
    matrix: np.ndarray, labels: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return each cluster's point count and the sums of squared distances and offsets from its anchor."""
    offsets = matrix - anchors.take(labels, axis=0)
    point_stats = np.column_stack(
        [np.ones(len(offsets)), np.einsum("ij,ij->i", offsets, offsets), offsets]
    )
    return sum_by_group(labels, point_stats, len(anchors))


def _assign_to_anchors(
    anchors: CentresByRun, block: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, dict[int, tuple]]:
    """Return the block's points and, for each run, their nearest anchors, margins and cluster statistics."""
    matrix, assignments = block[1], {}
    for run_id, centres in anchors.items():
        labels, (nearest_sq, second_sq) = np.zeros(len(matrix), np.int16), np.full(
            (2, len(matrix)), np.inf
        )
        for anchor_idx, sq_dists in enumerate(squared_distances(centres, matrix)):
            labels[sq_dists < nearest_sq] = anchor_idx
            nearest_sq, second_sq = np.minimum(nearest_sq, sq_dists), np.minimum(
                second_sq, np.maximum(nearest_sq, sq_dists)
            )
        assignments[run_id] = (
            labels,
            (np.sqrt(second_sq) - np.sqrt(nearest_sq)).astype(np.float32),
            _cluster_stats(matrix, labels, centres),
        )
    return matrix, assignments


def _lloyd_step(
    anchors: CentresByRun,
    runs: CentresByRun,
    anchored: tuple[np.ndarray, dict[int, tuple]],
) -> np.ndarray:
    """Compute per-cluster statistics and uncertain point counts for all ``runs`` over one block."""
    (matrix, assignments), run_stats = anchored, []
    for run_id, centres in runs.items():
        (labels, margins, cached_stats), drift = assignments[run_id], np.linalg.norm(
            centres - anchors[run_id], axis=1
        )
        uncertain_idx = np.flatnonzero(
            margins <= (drift + drift.max() + _MIN_MARGIN).take(labels)
        )
        points, old_labels = matrix.take(uncertain_idx, axis=0), labels.take(
            uncertain_idx
        )
        new_labels = squared_distances(points, centres).argmin(axis=1)
        added, removed = (
            _cluster_stats(
                points[new_labels != old_labels],
                ids[new_labels != old_labels],
                anchors[run_id],
            )
            for ids in (new_labels, old_labels)
        )
        run_stats.append(
            np.column_stack(
                [
                    cached_stats + added - removed,
                    np.bincount(old_labels, minlength=len(centres)),
                ]
            )
        )
    return np.vstack(run_stats)


def lloyd_steps(
    blocks: RDD, runs: CentresByRun, tolerance: float
) -> Iterator[tuple[Clustering, float]]:
    """Yield each run's clustering at every iteration, with the fraction of uncertain points in that scan.

    A run stops when a cluster becomes empty or the relative inertia improvement would fall below ``tolerance``.
    """
    anchored, uncertain_fraction = None, 1.0
    with ExitStack() as cache_stack:
        for _ in range(MAX_ITERATIONS):
            if uncertain_fraction >= MAX_UNCERTAIN_FRACTION:
                cache_stack.close()
                anchors, anchored = runs, blocks.map(
                    partial(_assign_to_anchors, runs)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                cache_stack.callback(anchored.unpersist)
            all_stats, next_runs = (
                merge_over_blocks(
                    anchored, partial(_lloyd_step, anchors, runs), np.add
                ),
                {},
            )
            uncertain_fraction, split_indices = all_stats[:, -1].sum() / all_stats[
                :, 0
            ].sum(), np.cumsum(list(map(len, runs.values())))
            for (run_id, centres), stats in zip(
                runs.items(), np.split(all_stats, split_indices)
            ):
                sizes, offsets, drift = (
                    stats[:, :1],
                    stats[:, 2:-1],
                    centres - anchors[run_id],
                )
                if not sizes.all():
                    continue
                inertia = max(
                    0.0,
                    float(
                        stats[:, 1].sum()
                        + (drift * (sizes * drift - 2 * offsets)).sum()
                    ),
                )
                yield Clustering(centres, inertia), uncertain_fraction
                means = anchors[run_id] + offsets / sizes
                if (sizes * (means - centres) ** 2).sum() > max(
                    tolerance * inertia, _EPSILON * sizes.sum()
                ):
                    next_runs[run_id] = means
            if not (runs := next_runs):
                return


def kmeans(
    points: StandardizedPoints, cluster_counts: Iterable[int], tolerance: float = 1e-5
) -> dict[int, Clustering]:
    """Return the best of ``NUM_INITS`` clusterings for each cluster count, excluding any with an empty cluster.

    Cluster counts are capped at the number of distinct points. Identical initialisations are deduplicated.
    """
    if not points.count:
        return {}
    cluster_counts, rng, best_by_k = (
        list(cluster_counts),
        np.random.default_rng(SEED),
        {},
    )
    blocks = _to_point_blocks(points, NUM_INITS * len(cluster_counts)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        pool = CandidatePool.oversample(blocks, max(cluster_counts))
        initial_centres = []
        for k in sorted({min(k, len(pool.points)) for k in cluster_counts}):
            initial_centres.extend(
                np.unique([pool.start(k, rng) for _ in range(NUM_INITS)], axis=0)
            )
        for result, _ in lloyd_steps(
            blocks, dict(enumerate(initial_centres)), tolerance
        ):
            best_by_k[len(result.centres)] = min(
                best_by_k.get(len(result.centres), result),
                result,
                key=lambda clustering: clustering.inertia,
            )
    finally:
        blocks.unpersist()
    return best_by_k


def nearest_centres(*centre_sets: np.ndarray) -> Column:
    """Return an array column with the index of the centre nearest to ``vector`` in each set of centres."""

    @F.arrow_udf("array<int>")
    def find_nearest(column: pa.Array) -> pa.Array:
        matrix = to_matrix(column)
        # Unlike a blocked matrix product, einsum computes every row the same way, so identical points share a cluster.
        distance_scores = (
            (centres**2).sum(axis=1) - 2 * np.einsum("ij,kj->ik", matrix, centres)
            for centres in centre_sets
        )
        return to_list_array(
            np.column_stack(
                [scores.argmin(axis=1) for scores in distance_scores]
            ).astype(np.int32)
        )

    return find_nearest("vector")


def assign_clusters(points: StandardizedPoints, count: int) -> DataFrame:
    """Add ``cluster_id`` (numbered from 1 by smallest member ID) and ``distance`` to the cluster mean."""
    clusterings = kmeans(points, [count])
    centre_idx = (
        nearest_centres(clusterings[max(clusterings)].centres)[0]
        if clusterings
        else F.lit(0)
    )
    assigned_df = points.rows.withColumn("centre", centre_idx)
    clusters_df = (
        assigned_df.groupBy("centre")
        .agg(F.min("id").alias("least_id"), vectors.mean_vector("vector").alias("mean"))
        .select(
            "centre",
            "mean",
            F.row_number().over(Window.orderBy("least_id")).alias("cluster_id"),
        )
    )
    joined_df = assigned_df.join(broadcast_if_small(clusters_df), "centre", "left")
    return joined_df.withColumn("distance", vectors.distance("vector", "mean")).drop(
        "centre", "mean"
    )
