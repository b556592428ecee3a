"""Hierarchical clustering: Ward linkage for the crop catalogue, and bisecting k-means for datasets of any size.

Both return one row per ``id`` and one ``group_<count>`` column per cut, labelling each cluster by its minimum id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.operators.bounded import collect_bounded, create_local_df
from tilth.operators.kmeans import kmeans
from tilth.operators.passes import squared_distances, run_concurrently
from tilth.operators.scaling import StandardizedPoints


def _ward_cuts(centroids: np.ndarray) -> dict[int, np.ndarray]:
    """Map each cluster count to the points' labels, where a label is the minimum index in the cluster."""
    active = np.arange(len(centroids))
    labels = np.arange(len(centroids))
    sizes = np.ones(len(centroids))
    cuts = {len(active): labels}
    while len(active) > 1:
        weights = sizes[active]
        cost = squared_distances(centroids[active], centroids[active]) / (
            1 / weights + 1 / weights[:, None]
        )
        np.fill_diagonal(cost, np.inf)
        target, source = sorted(
            active[list(np.unravel_index(cost.argmin(), cost.shape))]
        )
        centroids[target] = np.average(
            centroids[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        active = active[active != source]
        labels = np.where(labels == source, target, labels)
        cuts[len(active)] = labels
    return cuts


def ward_clusters(
    crops: StandardizedPoints, cluster_counts: Sequence[int]
) -> DataFrame:
    """Run exact Ward clustering on the driver, with one point per crop."""
    points = sorted(collect_bounded(crops.rows.select("id", "vector"), "crops"))
    ids = [point.id for point in points]
    cuts = _ward_cuts(np.array([point.vector for point in points]))
    columns = [[ids[label] for label in cuts[min(k, len(ids))]] for k in cluster_counts]
    schema = ", ".join(["id string", *(f"group_{k} string" for k in cluster_counts)])
    return create_local_df(crops.rows.sparkSession, zip(ids, *columns), schema)


class _Cluster(NamedTuple):
    """The points matching ``condition``. Their best split reduces inertia by ``gain``; ``side`` selects one child."""

    condition: Column
    least_id: Any
    gain: float = 0.0
    side: Column | None = None


def _evaluate_split(
    points: StandardizedPoints, condition: Column, may_split: bool
) -> _Cluster:
    members = points.rows.where(condition)
    count, min_id = members.agg(F.count("*"), F.min("id")).first()
    models = kmeans(StandardizedPoints(members, count), (1, 2)) if may_split else {}
    if 2 not in models:
        return _Cluster(condition, min_id)
    left_sq_dist, right_sq_dist = (
        sum(
            F.pow(F.col("vector")[axis] - value, 2)
            for axis, value in enumerate(centroid)
        )
        for centroid in models[2].centres.tolist()
    )
    return _Cluster(
        condition,
        min_id,
        models[1].inertia - models[2].inertia,
        left_sq_dist <= right_sq_dist,
    )


def bisecting_kmeans(points: StandardizedPoints, max_k: int) -> DataFrame:
    """Cluster for k = 2 to ``max_k``. Each step splits the highest-gain cluster by 2-means on all its points."""
    clusters, columns = [_evaluate_split(points, F.lit(True), True)], []
    for k in range(2, max_k + 1):
        if splittable := [
            i for i, cluster in enumerate(clusters) if cluster.side is not None
        ]:
            parent = clusters.pop(max(splittable, key=lambda i: clusters[i].gain))
            children = (parent.condition & parent.side, parent.condition & ~parent.side)
            clusters += run_concurrently(
                *(
                    partial(_evaluate_split, points, child, k < max_k)
                    for child in children
                )
            )
        label = F.coalesce(
            *(
                F.when(cluster.condition, F.lit(cluster.least_id))
                for cluster in clusters
            )
        )
        columns.append(
            label.cast(points.rows.schema["id"].dataType).alias(f"group_{k}")
        )
    return points.rows.select("id", *columns)
