"""Tests for shuffle and checkpoint disk usage during forest training and prediction."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tests.test_trees import (
    assert_same_trees,
    reference_forest,
    reference_probabilities,
    predict_probabilities,
    training_set,
)
from tilth.models import forests, lots, tree_model
from tilth.models.binning import BinnedSets
from tilth.models.forests import Forest, merge_tree_params


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_checkpoints(spark):
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def test_shuffle_size_per_stage_is_bounded_regardless_of_tree_count(spark, monkeypatch):
    monkeypatch.setattr(lots, "SUBTREE_ROWS", 290)
    monkeypatch.setattr(
        lots, "_LOTS_PER_CORE", 1 / spark.sparkContext.defaultParallelism
    )
    datasets = BinnedSets.of([training_set(spark)])
    stages = forests.grow(datasets, merge_tree_params([Forest(trees=7)], datasets)[0])
    shuffled_row_counts = [
        stage.ripe.blocks.selectExpr("sum(length(held_out))").first()[0]
        for stage in stages
    ]
    assert max(shuffled_row_counts) <= 3 * 600 < sum(shuffled_row_counts)


def test_multi_pass_prediction_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(tree_model, "BATCH_VOTES", 900)
    monkeypatch.setattr(tree_model, "SHARD_NODES", 40)
    monkeypatch.setattr(tree_model, "TILES_PER_CORE", 0)
    original_settle, vote_dfs = tree_model.settle, []
    monkeypatch.setattr(
        tree_model,
        "settle",
        lambda df: vote_dfs.append(original_settle(df)) or vote_dfs[-1],
    )
    forest = Forest(3, 4)
    datasets = BinnedSets.of([training_set(spark)])
    expected = reference_probabilities(
        reference_forest(forest, datasets), datasets.edges[0]
    )
    assert predict_probabilities(spark, forest.fit_each(datasets)[0]) == pytest.approx(
        expected, abs=1e-6
    )
    assert len(vote_dfs) == 2 and all(0 < df.count() < 400 for df in vote_dfs)


def test_multi_pass_partitioning_of_large_nodes_matches_reference_forest(
    spark, monkeypatch
):
    monkeypatch.setattr(lots, "SUBTREE_ROWS", 200)
    monkeypatch.setattr(
        lots, "_LOTS_PER_CORE", 1 / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(forests, "LEVELS_PER_DEAL", 1)
    original_held, calls = forests.held, []
    monkeypatch.setattr(
        forests, "held", lambda blocks: calls.append(blocks) or original_held(blocks)
    )
    forest = Forest(10, 2)
    datasets = BinnedSets.of([training_set(spark)])
    assert_same_trees(forest.fit_each(datasets)[0], reference_forest(forest, datasets))
    assert len(calls) > 1


def test_forest_fit_cleans_up_shuffle_files(spark):
    existing_files = list_shuffle_files(spark)
    model = Forest(3, 4).fit(training_set(spark))
    # One shuffle may remain: the first shuffle of a fit contains only the bin edge sketches.
    deadline = time.monotonic() + 10
    while (
        len(
            remaining_shuffle_ids := {
                file.name.split("_")[1]
                for file in list_shuffle_files(spark) - existing_files
            }
        )
        > 1
    ):
        assert time.monotonic() < deadline, remaining_shuffle_ids
        time.sleep(0.2)
    assert np.all(model.split_gains()[:3] > 0)


def test_forest_fit_cleans_up_binned_data_checkpoint(spark, monkeypatch):
    original_fit_each = Forest.fit_each
    checkpoints = []

    def spy_fit_each(forest, datasets):
        checkpoints.append(
            max(
                list_checkpoints(spark),
                key=lambda path: int(path.name.removeprefix("rdd-")),
            )
        )
        return original_fit_each(forest, datasets)

    monkeypatch.setattr(Forest, "fit_each", spy_fit_each)
    model = Forest(3, 4).fit(training_set(spark))
    assert checkpoints and not list_checkpoints(spark) & set(checkpoints)
    assert_same_trees(
        model, reference_forest(Forest(3, 4), BinnedSets.of([training_set(spark)]))
    )
