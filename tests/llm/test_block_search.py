"""Tests for block-max search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, run_sql
from tilth.llm import jobs, jobs_sql
from tilth.llm.block_search import BlockIndex, quantize, top_k
from tilth.operators.bounded import create_local_df

VECTORS_SCHEMA = "id long, weights array<long>"


def brute_force_top_k(query_ids, vectors, k):
    rows = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scored = sorted(
            (-sum(map(int.__mul__, vectors[query_id], vectors[key])), key)
            for key in candidate_ids
        )
        rows += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("largest", "tile_rows"), [(2, 16), (1_000, 32_768), (2**28, 200)]
)
def test_top_k_is_exact_with_ties_duplicates_and_multiple_tiles(
    spark, largest, tile_rows
):
    weights = np.random.default_rng(3).integers(-largest, largest + 1, (400, 6))
    weights[::3] = weights[0]
    vectors = dict(zip(range(-200, 200), weights.tolist()))
    df = create_local_df(spark, vectors.items(), VECTORS_SCHEMA)
    result = top_k(df.where("id % 10 = 0"), df, 7, block_rows=4, tile_rows=tile_rows)
    assert sorted(result.collect()) == brute_force_top_k(
        range(-200, 200, 10), vectors, 7
    )


def test_search_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(4)
    weights = np.repeat(rng.integers(-100, 100, (50, 16)), 64, axis=0) + rng.integers(
        -5, 5, (3_200, 16)
    )
    ids = np.arange(len(weights))
    index = BlockIndex(ids, weights, 32)
    result = index.search(ids[::100], weights[::100], 10)
    assert result["id"].to_pylist() == [
        row[2]
        for row in brute_force_top_k(ids[::100], dict(enumerate(weights.tolist())), 10)
    ]
    assert index.blocks_scored < 0.1 * len(ids[::100]) * len(index.forward)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {0: [1, 2], 1: [3], 2: [], 3: [-1, -1, 9], 6: [2**40, 1]}
    rows = [
        *valid_vectors.items(),
        (1, [3]),
        (1, [2, 9]),
        (4, None),
        (5, [1, None]),
        (None, [5, 5]),
    ]
    df = with_extra_columns(
        create_local_df(spark, rows, VECTORS_SCHEMA), "score", "rank", "shard", "asks"
    )
    assert sorted(top_k(df, df).collect()) == brute_force_top_k(
        valid_vectors, valid_vectors, 10
    )
    assert top_k(df, df.limit(0)).count() == top_k(df.limit(0), df).count() == 0
    assert top_k(df.where("id = 2"), df.where("id = 2")).count() == 0


def test_large_magnitude_vectors_raise_only_when_returned_score_overflows(spark):
    vectors = np.random.default_rng(5).normal(0, 0.3, (250, 5)) * [1, 1, 1, 0, 0]
    vectors[[7, 100], 0] = 1e6
    # For query 200, the large terms cancel exactly against vector 8, while vector 9 scores far below the minimum long.
    vectors[[200, 8, 9], 3:] = [[1e30, 1e30], [1e30, -1e30], [-1e30, 0]]
    vectors[8, :3] = 9 * vectors[200, :3]
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "id long, vector array<double>"
    )
    df = df.select("id", quantize("vector").alias("weights"))
    quantized, expected = [
        [math.floor(1024 * x) for x in vector] for vector in vectors
    ], []
    for query_id in (0, 100, 200):
        ranked = sorted(
            (-math.sumprod(quantized[query_id], weights), key)
            for key, weights in enumerate(quantized)
            if key != query_id
        )
        expected += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:10], start=1)
        ]
    assert sorted(top_k(df.where("id % 100 = 0"), df).collect()) == expected
    assert {(100, 7), (200, 8)} <= {row[::2] for row in expected}
    with pytest.raises(Exception, match="query 200 and vector 9 overflows"):
        top_k(df.where("id = 200"), df.where("id < 10")).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    weights = create_local_df(spark, rows, "vector array<float>").select(
        quantize("vector")
    )
    assert [row[0] for row in weights.collect()] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_search_embeddings_job_matches_sql(spark, medium):
    assert_same_rows(
        jobs.search_embeddings(spark, medium).toArrow(),
        run_sql(medium, jobs_sql.HIGHEST_INNER_PRODUCTS),
    )
