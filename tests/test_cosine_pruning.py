"""Tests for cone tree and inverted index correctness and pruning rates against brute-force search."""

import numpy as np
import pytest

from tests.support import make_vectors_df
from tilth.operators.cone_tree import ConeNode
from tilth.operators.inverted_index import partition_by_terms


def random_preference_vectors(count, min_rating=1):
    """Generate sparse, unit-length rating vectors with skewed crop popularity."""
    rng = np.random.default_rng(1)
    ratings = rng.integers(min_rating, 6, (count, 24)) * (
        rng.random((count, 24)) < np.geomspace(0.4, 0.03, 24)
    )
    ratings = ratings[ratings.any(axis=1)]
    return ratings / np.linalg.norm(ratings, axis=1, keepdims=True)


@pytest.mark.parametrize("lowest, most_compared", [(1, 0.7), (-2, 1.0)])
def test_cone_tree_sums_match_brute_force(lowest, most_compared):
    vectors = random_preference_vectors(20_000, lowest)
    vectors[::3] = vectors[1]
    weighted = np.random.default_rng(2).random((len(vectors), 3))
    unweighted = (vectors != 0).astype(float)
    sums, num_comparisons = ConeNode.of(vectors, weighted, unweighted).sums(
        vectors[:300], 0.1, 9
    )
    cosines = (vectors[:300] @ vectors.T).round(9)
    # Rounding changes each cosine by at most 5e-10, a relative error of at most 5e-9 for cosines >= 0.1.
    assert sums[:, :3] == pytest.approx(
        (cosines * (cosines >= 0.1)) @ weighted, rel=5e-9
    )
    assert (
        np.array_equal(sums[:, 3:], (cosines >= 0.1) @ unweighted)
        and num_comparisons <= most_compared * cosines.size
    )


def test_inverted_index_finds_all_neighbors_and_prunes_most_pairs(spark):
    vectors = np.unique(random_preference_vectors(3_000), axis=0)
    query_vectors, radius = vectors[::10], 0.45
    queries_df = make_vectors_df(spark, "query", query_vectors).selectExpr(
        "*", f"{radius}D AS radius"
    )
    query_cells_df, point_cells_df, _ = partition_by_terms(
        queries_df, make_vectors_df(spark, "point", vectors), 100
    )
    query_cells, point_cells = (
        df.select(df.columns[0], "cell").toPandas()
        for df in (query_cells_df, point_cells_df)
    )
    candidates = query_cells.merge(point_cells)
    neighbor_pairs = set(
        zip(*np.nonzero(query_vectors @ vectors.T >= 1 - radius**2 / 2))
    )
    assert len(neighbor_pairs) > 3 * len(query_vectors) and neighbor_pairs <= set(
        zip(candidates["query"], candidates.point)
    )
    assert (
        len(candidates) < len(query_vectors) * len(vectors) / 8
        and point_cells.cell.value_counts().max() < 150
    )
