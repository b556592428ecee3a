"""Tests that per-task memory stays bounded and that chunked processing does not change results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tilth.models import lots, tree_model, user_neighbors
from tilth.models.binning import BINS, Block
from tilth.models.gini import TreeParams, root_path_hashes
from tilth.models.trees import Subtrees
from tilth.operators.bounded import create_local_df
from tilth.operators.passes import to_list_array, to_matrix
from tilth.session import default_settings


def run_with_peak_memory(func):
    """Call ``func`` and return its result and the peak bytes it held in NumPy arrays and Python objects."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_random_block(num_rows, num_features, num_classes):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, BINS, (num_rows, num_features), np.int8)
    labels = rng.integers(0, num_classes, num_rows, np.int32)
    return Block(
        bins, labels, np.arange(num_rows, dtype=np.uint64), np.arange(num_rows) % 2 == 0
    )


def grow_subtrees(block, num_trees, max_depth, num_classes):
    seeds = np.arange(num_trees)
    ones = np.ones(num_trees, int)
    lower_bounds = np.zeros((num_trees, block.bins.shape[1]), np.int8)
    params = TreeParams(
        lower_bounds.shape[1],
        num_classes,
        seeds,
        max_depth * ones,
        ones,
        2 * ones,
        2 * ones,
        ones > 0,
    )
    roots = {
        "tree": seeds,
        "node": ones,
        "path": root_path_hashes(seeds),
        "low": to_list_array(lower_bounds),
    }
    return list(
        params.finish(
            block, pa.table(roots | {"high": to_list_array(lower_bounds + (BINS - 1))})
        )
    )


def test_wide_block_is_routed_to_buckets_one_copy_at_a_time():
    block = make_random_block(20_000, 40, 3)
    full_bounds = {"low": [0] * 40, "high": [BINS - 1] * 40}
    boxes = [
        {"lane": lane, "target": {"lot": f"0/{lane}", "lane": lane, "parts": 1}}
        | full_bounds
        for lane in range(100)
    ]
    batch = pa.RecordBatch.from_pylist(
        [{"set_no": 0, "part": 0, "boxes": boxes} | block.stored()]
    )
    row_counts, peak = run_with_peak_memory(
        lambda: [
            len(Block.of_table(routed).key)
            for routed in lots._route_rows_to_buckets(iter([batch]))
        ]
    )
    assert row_counts == [20_000] * 100 and peak < 10 * batch.nbytes


def test_shard_is_deserialized_in_chunks(monkeypatch):
    block = make_random_block(4_000, 4, 5)
    shard = pa.concat_tables(
        subtrees.stored() for subtrees in grow_subtrees(block, 60, 20, 5)
    )
    baseline_votes, baseline_peak = run_with_peak_memory(
        lambda: tree_model._sum_votes(block.bins[:50], shard, 5)
    )
    monkeypatch.setattr(tree_model, "NODES_AT_ONCE", 4_000)
    chunked_votes, chunked_peak = run_with_peak_memory(
        lambda: tree_model._sum_votes(block.bins[:50], shard, 5)
    )
    assert (
        np.array_equal(chunked_votes, baseline_votes)
        and chunked_peak < baseline_peak / 5
    )
    assert baseline_votes.sum(axis=1) * 2.0**-40 == pytest.approx(
        np.full(50, len(Subtrees.of(shard).tops))
    )


def test_scoring_streams_shard_and_holds_one_copy_of_votes(monkeypatch):
    monkeypatch.setattr(tree_model, "NODES_AT_ONCE", 100)
    block = make_random_block(100_000, 4, 40)
    arrow_bytes = []
    (subtrees,) = grow_subtrees(block.take(np.arange(2_000)), 1, 20, 40)
    batch = pa.table({"id": block.key, "bins": to_list_array(block.bins)})

    def iter_shard_batches():
        for _ in range(12):
            arrow_bytes.append(pa.total_allocated_bytes())
            yield from subtrees.stored().take([0]).to_batches()

    def sum_votes_per_row():
        return [
            to_matrix(chunk["votes"]).sum(axis=1)
            for chunk in tree_model._score_shard(40, batch, iter_shard_batches())
        ]

    sums, peak = run_with_peak_memory(sum_votes_per_row)
    assert len(sums) > 10 and np.allclose(
        np.concatenate(sums) * 2.0**-40, np.full(100_000, 12)
    )
    assert (
        peak < 1.5 * 100_000 * 40 * 8
        and max(arrow_bytes) - arrow_bytes[0] < 4 * subtrees.stored().nbytes
    )


def make_random_tile(num_rows, num_crops=40):
    """Return an Arrow table of random rating profiles, plus their unit vectors and ratings as matrices."""
    rng = np.random.default_rng(1)
    ratings = rng.integers(1, 6, (num_rows, num_crops)) * (
        rng.random((num_rows, num_crops)) < 0.2
    )
    ratings[:, 0] += ~ratings.any(axis=1)
    norms = np.linalg.norm(ratings, axis=1)
    vectors = ratings / norms[:, None]
    columns = {
        "vector": to_list_array(vectors),
        "rated": to_list_array(ratings > 0),
        "length": norms,
        "rating_sum": norms,
    }
    return pa.table(columns | {"users": np.ones(num_rows, int)}), vectors, ratings


def similarity_weights(queries, vectors):
    cosines = (queries @ vectors.T).round(9)
    return cosines * (cosines >= 0.1)


def test_all_crop_stats_peak_memory_is_below_twice_the_tile_vectors():
    tile, vectors, ratings = make_random_tile(200_000)
    sums, peak = run_with_peak_memory(
        lambda: user_neighbors._neighbor_sums(
            tile[:5], tile, user_neighbors._all_crop_rating_stats
        )
    )
    weights = similarity_weights(vectors[:5], vectors)
    rated_mask = (ratings > 0).astype(float)
    assert sums == pytest.approx(
        np.hstack(
            [weights @ ratings, weights @ rated_mask, (weights > 0) @ rated_mask]
        ),
        rel=5e-9,
    )
    assert peak < 2 * vectors.nbytes


def test_peak_memory_with_many_queries_is_close_to_output_size():
    tile, vectors, ratings = make_random_tile(100_000)
    sums, peak = run_with_peak_memory(
        lambda: user_neighbors._neighbor_sums(
            tile, tile[:30], user_neighbors._all_crop_rating_stats
        )
    )
    assert np.allclose(
        sums[:, :40],
        similarity_weights(vectors, vectors[:30]) @ ratings[:30],
        rtol=5e-9,
        atol=0,
    )
    assert peak < 1.2 * sums.nbytes


def test_single_crop_stats_do_not_copy_entire_tile():
    tile, vectors, _ = make_random_tile(200_000)
    sums, peak = run_with_peak_memory(
        lambda: user_neighbors._neighbor_sums(
            tile[:5], tile, user_neighbors._single_crop_rating_stats
        )
    )
    weights = similarity_weights(vectors[:5], vectors)
    expected = (
        weights @ tile["rating_sum"].to_numpy(),
        weights.sum(axis=1),
        (weights > 0).sum(axis=1),
    )
    assert (
        sums == pytest.approx(np.column_stack(expected), rel=5e-9)
        and peak < vectors.nbytes / 2
    )


def test_similarity_stats_do_not_copy_entire_tile():
    tile, vectors, _ = make_random_tile(200_000)
    sums, peak = run_with_peak_memory(
        lambda: user_neighbors._neighbor_sums(
            tile[:5], tile, user_neighbors._similarity_stats
        )
    )
    weights = similarity_weights(vectors[:5], vectors)
    assert sums == pytest.approx(
        np.column_stack([weights.sum(axis=1), (weights > 0).sum(axis=1)]), rel=5e-9
    )
    assert peak < vectors.nbytes / 2


def test_streamed_tile_is_never_fully_materialized():
    (tile, vectors, ratings), arrow_bytes = make_random_tile(200_000), []

    def iter_tile_batches():
        for row_idx in np.split(np.arange(200_000), 40):
            arrow_bytes.append(pa.total_allocated_bytes())
            yield from tile.take(row_idx).to_batches()

    sums = user_neighbors._neighbor_sums(
        tile[:5], iter_tile_batches(), user_neighbors._all_crop_rating_stats
    )
    assert sums[:, :40] == pytest.approx(
        similarity_weights(vectors[:5], vectors) @ ratings, rel=5e-9
    )
    assert max(arrow_bytes) - arrow_bytes[0] < vectors.nbytes / 3


def large_user_model(spark, monkeypatch):
    """Return a 25,000-user model, its vectors and ratings, and a list recording the largest tile batch of each run."""
    (_, vectors, ratings), original_stream_in_cells, largest_batches = (
        make_random_tile(25_000),
        user_neighbors.stream_in_cells,
        [],
    )

    def measure_batches(_, batches):
        return (
            pa.table({"bytes": [batch.nbytes], "columns": [batch.column_names]})
            for batch in batches
        )

    def spy_stream_in_cells(queries_df, candidates_df, tiles, salt, *args):
        batch_stats_df = original_stream_in_cells(
            queries_df,
            candidates_df,
            tiles,
            salt,
            measure_batches,
            "bytes long, columns array<string>",
        )
        largest_batches.append(max(batch_stats_df.collect()))
        return original_stream_in_cells(queries_df, candidates_df, tiles, salt, *args)

    monkeypatch.setattr(user_neighbors, "stream_in_cells", spy_stream_in_cells)
    rating_lists = pa.ListArray.from_arrays(
        to_list_array(ratings).offsets,
        pa.array(ratings.ravel() * 1.0, mask=ratings.ravel() == 0),
    )
    profiles = {
        "user_id": np.arange(25_000).astype(str),
        "ratings": rating_lists,
        "vector": to_list_array(vectors),
    }
    profiles = spark.createDataFrame(
        pa.table(profiles | {"length": np.linalg.norm(ratings, axis=1)})
    )
    return (
        user_neighbors.NeighborModel([f"{crop:02d}" for crop in range(40)], profiles),
        vectors,
        ratings,
        largest_batches,
    )


def test_rating_prediction_streams_all_crop_raters_in_batches(spark, monkeypatch):
    (model, vectors, ratings, largest_batches), schema = (
        large_user_model(spark, monkeypatch),
        "user_id string, crop string",
    )
    crop_idx = int(ratings[0].argmin())
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        (actual,) = model.ratings_of(
            create_local_df(spark, [("0", model.crops[crop_idx])], schema)
        ).collect()
    weights = similarity_weights(vectors[0], vectors) * (ratings[:, crop_idx] > 0)
    assert actual.rating == pytest.approx(
        weights @ ratings[:, crop_idx] / weights.sum(), rel=5e-9
    )
    assert largest_batches[0].bytes < vectors[ratings[:, crop_idx] > 0].nbytes / 5


def test_connections_prune_unused_columns_and_count_all_neighbors(spark, monkeypatch):
    model, vectors, _, largest_batches = large_user_model(spark, monkeypatch)
    (actual,), weights = model.connections().where(
        "user_id = '0'"
    ).collect(), similarity_weights(vectors[0], vectors[1:])
    assert (actual.neighbors, actual.similarity_sum) == (
        np.count_nonzero(weights),
        pytest.approx(weights.sum()),
    )
    assert largest_batches[0].bytes < vectors.nbytes / 2 and not {
        "rated",
        "length",
    } & set(largest_batches[0].columns)
