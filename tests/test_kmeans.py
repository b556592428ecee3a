"""Tests for bound-accelerated Lloyd iterations against the naive algorithm, and for oversampled initialization."""

import numpy as np
import pytest

from tests.support import pairwise_distances
from tilth.operators import kmeans
from tilth.operators.kmeans import lloyd_steps
from tilth.operators.scaling import StandardizedPoints
from tilth.operators.seeding import SAMPLES_PER_ROUND, SAMPLING_ROUNDS, CandidatePool

RNG = np.random.default_rng(3)
POINTS = RNG.normal(0, 2, (8, 4)).repeat(500, axis=0) + RNG.normal(0, 1, (4_000, 4))


def make_blocks_rdd(spark, points, num_blocks=5):
    block_indices = np.array_split(np.arange(len(points)), num_blocks)
    return spark.sparkContext.parallelize(
        [(indices.astype(np.uint64), points[indices]) for indices in block_indices], 2
    )


def test_bounds_skip_most_distance_computations_and_match_naive_lloyd(spark):
    centroids = POINTS[:5]
    steps = list(
        lloyd_steps(make_blocks_rdd(spark, POINTS), {0: centroids}, tolerance=0)
    )
    for result, _ in steps:
        distances = pairwise_distances(centroids, POINTS)
        assert result.centres == pytest.approx(
            centroids
        ) and result.inertia == pytest.approx((distances.min(axis=0) ** 2).sum())
        centroids = np.array(
            [
                POINTS[distances.argmin(axis=0) == cluster].mean(axis=0)
                for cluster in range(5)
            ]
        )
    assert centroids == pytest.approx(steps[-1][0].centres)
    assert (
        len(steps) > 5
        and np.mean(
            [recomputed_fraction for _, recomputed_fraction in steps[len(steps) // 2 :]]
        )
        < 0.25
    )


def test_candidate_pool_represents_all_points_regardless_of_block_count(spark):
    points = np.vstack([POINTS, [[500.0, 0, 0, 0]]])
    pool, other_pool = (
        CandidatePool.oversample(make_blocks_rdd(spark, points, num_blocks), 5)
        for num_blocks in (3, 40)
    )
    assert (
        pool.points == pytest.approx(other_pool.points)
        and len(pool.points) <= SAMPLING_ROUNDS * SAMPLES_PER_ROUND
    )
    assert pool.weights.sum() == len(
        points
    ) and pool.weights @ pool.points == pytest.approx(points.sum(axis=0))
    assert pool.points[:, 0].max() == 500


def test_oversampling_continues_until_enough_distinct_points_are_found(spark):
    points = (30.0 ** np.arange(6)).repeat([20_000, 300, 300, 300, 300, 300])[:, None]
    assert len(CandidatePool.oversample(make_blocks_rdd(spark, points), 6).points) == 6
    assert (
        len(CandidatePool.oversample(make_blocks_rdd(spark, points[:20_001]), 6).points)
        == 2
    )


@pytest.mark.parametrize("per_core", [300, 1_200])
def test_partition_size_is_bounded_regardless_of_table_size(
    spark, monkeypatch, per_core
):
    monkeypatch.setattr(kmeans, "TASK_NOTES", 20_000)
    num_points = per_core * spark.sparkContext.defaultParallelism
    points_df = spark.range(num_points, numPartitions=1).selectExpr(
        "id", "array(double(id)) AS vector"
    )
    partition_sizes = (
        kmeans._to_point_blocks(StandardizedPoints(points_df, num_points), runs=100)
        .map(lambda block: len(block[0]))
        .glom()
        .map(sum)
        .collect()
    )
    assert sum(partition_sizes) == num_points and max(partition_sizes) <= 200
