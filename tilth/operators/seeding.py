"""K-means initialisation by parallel oversampling, or k-means|| (Bahmani et al., 2012).

Each of a few passes samples many points, weighted by squared distance to the nearest existing candidate. A final pass
weights each candidate by the number of points assigned to it. Any number of initialisations, for any cluster count,
can then be generated from this small pool without rescanning the data.

The input is an RDD of blocks, each a tuple of hashed ids and a point matrix.
"""

from __future__ import annotations

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tilth.functions.draws import splitmix64
from tilth.operators.passes import merge_over_blocks, squared_distances, sum_by_group

SAMPLING_ROUNDS = 3
SAMPLES_PER_ROUND = 96
_POOL_MAX_ITERATIONS = 50


def _sample_candidates(
    drawn: np.ndarray | None, number: int, block: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sample points weighted by squared distance, using exponential priorities. Return (priority, *point) rows."""
    (keys, matrix), weights = block, 1.0
    if drawn is not None:
        weights = (
            (matrix - drawn[squared_distances(matrix, drawn).argmin(axis=1)]) ** 2
        ).sum(axis=1)
    with np.errstate(divide="ignore"):
        priorities = (
            -np.log(((splitmix64(keys, np.array([number])) >> 12) + 0.5) / 2**52)
            / weights
        )
    return _select_top_candidates(np.column_stack([priorities, matrix]))


def _select_top_candidates(*runners: np.ndarray) -> np.ndarray:
    candidates = np.vstack(runners)
    candidates = candidates[np.argsort(candidates[:, 0])[:SAMPLES_PER_ROUND]]
    return candidates[candidates[:, 0] < np.inf]


def _compute_candidate_weights(
    drawn: np.ndarray, block: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    nearest = squared_distances(block[1], drawn).argmin(axis=1)
    return sum_by_group(
        nearest,
        np.column_stack([np.ones(len(nearest)), block[1] - drawn[nearest]]),
        len(drawn),
    )


class CandidatePool(NamedTuple):
    """Distinct candidate centroids. Each is the mean of its assigned data points, weighted by their count."""

    points: np.ndarray
    weights: np.ndarray

    @classmethod
    def oversample(cls, blocks: RDD, min_candidates: int) -> CandidatePool:
        """Build a pool of at least ``min_candidates`` points, unless the data has fewer distinct points."""
        candidates = None
        for round_number in count(1):
            sampled = merge_over_blocks(
                blocks,
                partial(_sample_candidates, candidates, round_number),
                _select_top_candidates,
            )[:, 1:]
            previous = sampled[:0] if candidates is None else candidates
            candidates = np.unique(np.vstack([previous, sampled]), axis=0)
            if (
                len(candidates) == len(previous)
                or round_number >= SAMPLING_ROUNDS
                and len(candidates) >= min_candidates
            ):
                break
        totals = merge_over_blocks(
            blocks, partial(_compute_candidate_weights, candidates), np.add
        )
        non_empty = totals[:, 0] > 0
        return cls(
            candidates[non_empty] + totals[non_empty, 1:] / totals[non_empty, :1],
            totals[non_empty, 0],
        )

    def start(self, num_clusters: int, rng: np.random.Generator) -> np.ndarray:
        """Return sorted initial centroids, sampled from the pool with k-means++.

        Lloyd's algorithm refines them on the pool, stopping early on convergence or if a cluster becomes empty.
        """
        centroids = []
        min_sq_distances = np.full(len(self.points), np.inf)
        for _ in range(num_clusters):
            sampling_weights = self.weights * (min_sq_distances if centroids else 1)
            centroids.append(
                rng.choice(self.points, p=sampling_weights / sampling_weights.sum())
            )
            min_sq_distances = np.minimum(
                min_sq_distances, ((self.points - centroids[-1]) ** 2).sum(axis=1)
            )
        centroids = np.array(centroids)
        weighted_points = np.column_stack(
            [self.weights, self.points * self.weights[:, None]]
        )
        for _ in range(_POOL_MAX_ITERATIONS):
            totals = sum_by_group(
                squared_distances(self.points, centroids).argmin(axis=1),
                weighted_points,
                num_clusters,
            )
            if not totals[:, 0].all() or np.array_equal(
                centroids, centroids := totals[:, 1:] / totals[:, :1]
            ):
                break
        return centroids[np.lexsort(centroids.T)]
