"""Sum over all unit vectors whose cosine similarity to a query meets a threshold, without comparing every pair.

The vectors are split recursively on their highest-variance component. Each node is a cone: the directions whose
components lie between the node's minimum and maximum. This bounds a query's similarity to all its members. Cones
entirely below the threshold are pruned. Cones entirely above it are evaluated from their moments, since a
cosine-weighted sum is linear in the query. Only leaves that straddle the threshold need pairwise comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tilth.operators.passes import split_into_chunks

LEAF_ROWS = 256
# Number of queries compared with a leaf at a time, so that their cosines fit in the CPU cache.
_QUERY_BATCH_SIZE = 256
# Minimum fraction of rows on each side of a split, which bounds the tree depth.
_MIN_SPLIT_FRACTION = 1 / 16
# Rows sampled to choose the split component, and the split threshold as a fraction of that component's typical value.
_PROBE_SAMPLE_ROWS = 1_024
_STRONG_FRACTION = 0.7


@dataclass(frozen=True)
class ConeNode:
    """A tree node over unit vectors, each with values for cosine-weighted sums and values for unweighted sums.

    ``moments`` and ``totals`` are aggregates over the whole subtree. A leaf stores the three matrices in ``members``.
    """

    size: int
    least: np.ndarray
    greatest: np.ndarray
    moments: np.ndarray
    totals: np.ndarray
    halves: tuple[ConeNode, ...] = ()
    members: tuple[np.ndarray, ...] = ()

    @classmethod
    def of(
        cls,
        vectors: np.ndarray,
        weighted: np.ndarray,
        unweighted: np.ndarray,
        indices: np.ndarray | None = None,
    ) -> ConeNode:
        """Build a tree over the matrix rows at ``indices`` (all rows by default)."""
        indices = np.arange(len(vectors)) if indices is None else indices
        if len(indices) <= LEAF_ROWS:
            members = leaf_vectors, weighted, unweighted = (
                vectors[indices],
                weighted[indices],
                unweighted[indices],
            )
            bounds = leaf_vectors.min(axis=0), leaf_vectors.max(axis=0)
            return cls(
                len(indices),
                *bounds,
                leaf_vectors.T @ weighted,
                unweighted.sum(axis=0),
                members=members,
            )
        values = vectors[
            indices,
            vectors[indices[:: 1 + len(indices) // _PROBE_SAMPLE_ROWS]]
            .var(axis=0)
            .argmax(),
        ]
        typical_value = (values**2).sum() / (np.abs(values).sum() or 1)
        min_rows = max(1, int(_MIN_SPLIT_FRACTION * len(indices)))
        split = np.clip(
            np.count_nonzero(values < _STRONG_FRACTION * typical_value),
            min_rows,
            len(indices) - min_rows,
        )
        left, right = (
            cls.of(vectors, weighted, unweighted, part)
            for part in np.split(indices[values.argpartition(split)], [split])
        )
        bounds = np.minimum(left.least, right.least), np.maximum(
            left.greatest, right.greatest
        )
        return cls(
            len(indices),
            *bounds,
            left.moments + right.moments,
            left.totals + right.totals,
            halves=(left, right),
        )

    def sums(
        self, queries: np.ndarray, threshold: float, decimals: int
    ) -> tuple[np.ndarray, int]:
        """Return each query's sums (weighted, then unweighted) and the number of pairwise comparisons made.

        Cosines are rounded to ``decimals`` before being compared with the threshold. Cones evaluated from their
        moments use unrounded weights; the difference is within the rounding error.
        """
        sums = np.zeros((len(queries), self.moments.shape[1] + len(self.totals)))
        num_comparisons = 0
        stack = [(self, np.arange(len(queries)))]
        has_negatives = queries.min() < 0
        while stack:
            cone, query_indices = stack.pop()
            active_queries = queries.take(query_indices, axis=0)
            slack = 10.0**-decimals + (
                np.minimum(active_queries, 0) @ (cone.least - cone.greatest)
                if has_negatives
                else 0
            )
            # Using the moments costs as much as comparing one member per component, so skip them for small cones.
            above = (active_queries @ cone.least - slack >= threshold) & (
                cone.size > len(cone.least)
            )
            if above.any():
                sums[query_indices[above]] += np.hstack(
                    [
                        active_queries[above] @ cone.moments,
                        np.tile(cone.totals, (above.sum(), 1)),
                    ]
                )
            query_indices = query_indices[
                ~above & (active_queries @ cone.greatest + slack >= threshold)
            ]
            if len(query_indices) and cone.halves:
                stack += [(child, query_indices) for child in cone.halves]
            elif len(query_indices):
                vectors, weighted, unweighted = cone.members
                num_comparisons += len(query_indices) * len(vectors)
                for chunk in split_into_chunks(query_indices, _QUERY_BATCH_SIZE):
                    cosines = queries.take(chunk, axis=0) @ vectors.T
                    match_mask = (
                        cosines.round(decimals, out=cosines) >= threshold
                    ).astype(float)
                    cosines *= match_mask
                    sums[chunk] += np.hstack(
                        [cosines @ weighted, match_mask @ unweighted]
                    )
        return sums, num_comparisons
