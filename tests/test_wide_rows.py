"""Tests of executor memory use while wide rows are binned, stored, aggregated and repartitioned."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_task_memory import make_random_block, run_with_peak_memory
from tests.test_trees import (
    FOLD,
    POINTS,
    assert_same_trees,
    reference_forest,
    training_set,
)
from tilth.models import binning, forests
from tilth.models.binning import BINS, BinnedSets
from tilth.models.boosting import Boosting
from tilth.models.encoding import TrainingSet
from tilth.models.forests import Forest, merge_tree_params
from tilth.models.gini import TreeParams, root_path_hashes
from tilth.operators.passes import to_list_array


@pytest.fixture(scope="module")
def wide(spark):
    vector_sql = (
        "transform(sequence(1, 43), it -> round(sin(id * it) * it * it)) AS vector"
    )
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS sample_id", vector_sql, "int(id % 3) AS class_no"
    )
    return TrainingSet(df, 30_000, 3)


def test_per_feature_sketches_give_same_bin_edges_as_joint_sketch(wide):
    df = wide.rows.selectExpr(
        "*", "int(sample_id % 4) AS set_no", "sample_id % 7 = 0 AS held_out"
    )
    train_features = (
        F.when(~F.col("held_out"), F.col("vector")[feature]) for feature in range(43)
    )
    joint_sketch = F.array(
        *(
            F.percentile_approx(values, [step / BINS for step in range(1, BINS)])
            for values in train_features
        )
    )
    datasets = BinnedSets.of_tagged(df, [3] * 4)
    assert datasets.edges.tolist() == [
        edges for _, edges in sorted(df.groupBy("set_no").agg(joint_sketch).collect())
    ]
    assert (
        datasets.rows == [7_500] * 4
        and binning._compute_bin_edges(df, 43).count() == 4 * 43
    )


def test_large_blocks_are_stored_and_repartitioned_in_small_chunks(wide, monkeypatch):
    monkeypatch.setattr(binning, "LEAST_BLOCK_ROWS", 15_000)
    datasets = BinnedSets.of([wide])
    repartitioned = next(
        forests.grow(datasets, merge_tree_params([Forest(3, 3)], datasets)[0])
    ).ripe.blocks
    for blocks in (datasets.blocks, repartitioned):
        max_bytes, row_count = blocks.selectExpr(
            "max(length(bins))", "sum(length(held_out))"
        ).first()
        assert max_bytes <= 2**18 and row_count == 30_000


def test_chunk_size_does_not_affect_trees(spark, monkeypatch):
    forest = Forest(3, 5)
    booster = Boosting(iterations=2, max_depth=3)
    training_sets = [
        training_set(spark, mask, np.tile(POINTS, 3)) for mask in (FOLD == 1, FOLD != 1)
    ]
    trees = reference_forest(forest, BinnedSets.of(training_sets[1:]))
    unchunked = BinnedSets.of(training_sets)
    monkeypatch.setattr(binning, "PIECE_BYTES", 200)
    chunked = BinnedSets.of(training_sets)
    assert chunked.blocks.count() > 10 * unchunked.blocks.count()
    assert_same_trees(forest.fit_each(chunked)[1], trees)
    assert sorted(booster.fit_each(chunked)[1].subtrees.collect()) == sorted(
        booster.fit_each(unchunked)[1].subtrees.collect()
    )


def test_histograms_of_many_open_nodes_are_yielded_incrementally():
    block = make_random_block(4_000, 40, 26)
    seed = np.arange(400)
    ones = np.ones(400, int)
    params = TreeParams(40, 26, seed, 20 * ones, ones, 2 * ones, 6 * ones, ones < 0)
    low = np.zeros((400, 40), np.int8)
    roots = {
        "tree": seed,
        "node": ones,
        "path": root_path_hashes(seed),
        "low": to_list_array(low),
    }
    open_nodes = pa.table(roots | {"high": to_list_array(low + (BINS - 1))})

    def count_rows_per_tree():
        return sum(
            np.bincount(batch["tree"], batch["rows"], 400)
            for batch in forests._build_histograms(params, block, open_nodes)
        )

    row_counts, peak_bytes = run_with_peak_memory(count_rows_per_tree)
    assert (
        np.array_equal(row_counts, np.full(400, 6 * 2_000)) and peak_bytes < 8 * 2**20
    )
