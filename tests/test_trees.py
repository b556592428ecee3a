"""Tests of the tree learners against a brute-force reference implementation, and of their saved models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle

from tilth.models import binning, boosting, forests, gini, lots, tree_model
from tilth.models.binning import BINS, BinnedSets, Block, to_bins
from tilth.models.boosting import Boosting
from tilth.models.classifier import Classifier
from tilth.models.encoding import TrainingSet
from tilth.models.forests import Forest, merge_tree_params
from tilth.models.gini import child_path_hashes, root_path_hashes
from tilth.operators.passes import to_list_array
from tilth.sources.tables import filter_complete_samples, read_samples

RNG = np.random.default_rng(0)
POINTS = RNG.integers(0, 6, (600, 4)).astype(float)
# A third of the rows are duplicates, which no split can separate.
POINTS[::3] = POINTS[0]
LABELS = (
    ((POINTS[:, 0] + POINTS[:, 1] * POINTS[:, 2] / 5 + RNG.normal(0, 1, 600)) // 3)
    .clip(0, 2)
    .astype(np.int32)
)
FOLD = np.arange(600) % 5 + 1
PERCENT = np.arange(600) // 300 * 50 + 50


def training_set(spark, selection=slice(None), points=POINTS):
    columns = {
        "sample_id": np.arange(600),
        "vector": points,
        "class_no": LABELS,
        "fold": FOLD,
        "percent": PERCENT,
    }
    table = pa.table(
        {name: list(values[selection]) for name, values in columns.items()}
    )
    return TrainingSet(spark.createDataFrame(table).coalesce(2), len(table), 3)


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the task size limits so that 600 rows exercise every code path used for large tables."""
    monkeypatch.setattr(binning, "BLOCK_ROWS", 70)
    monkeypatch.setattr(lots, "SUBTREE_ROWS", 60)
    monkeypatch.setattr(forests, "LEVELS_PER_DEAL", 3)
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 300)
    monkeypatch.setattr(tree_model, "SHARD_NODES", 40)
    monkeypatch.setattr(tree_model, "BATCH_VOTES", 700)


def reference_tree_splits(
    bins, stats, candidates, score, is_valid_split, depth, rows, node=1
):
    """Return {node: (feature, last left bin, gain, summed stats)} from an exhaustive split search over the rows."""
    best = (0, BINS, 0.0)
    total = stats[rows].sum(axis=0)
    for feature in candidates(node) if depth else ():
        distinct_bins = np.unique(bins[rows, feature]).tolist()
        for low, high in zip(distinct_bins, distinct_bins[1:]):
            left = stats[rows[bins[rows, feature] <= low]].sum(axis=0)
            gain = score(left) + score(total - left) - score(total)
            if is_valid_split(left, total - left) and gain > max(best[2], 1e-6):
                best = feature, (low + high - 1) // 2, gain
    nodes = {node: (*best, total)}
    goes_right = bins[rows, best[0]] > best[1]
    for side in (0, 1) if best[2] else ():
        nodes |= reference_tree_splits(
            bins,
            stats,
            candidates,
            score,
            is_valid_split,
            depth - 1,
            rows[goes_right == side],
            2 * node + side,
        )
    return nodes


def lookup_leaf_stats(tree, bins):
    def traverse(row, node=1):
        feature, last_left, _, stats = tree[node]
        return (
            stats
            if last_left == BINS
            else traverse(row, 2 * node + int(row[feature] > last_left))
        )

    return np.array([traverse(row) for row in bins])


def reference_forest(forest, datasets):
    block, (params, _) = Block.of(*datasets.blocks.collect()), merge_tree_params(
        [forest], datasets
    )

    def path_hash(tree, node):
        return (
            root_path_hashes(tree)
            if node == 1
            else child_path_hashes(path_hash(tree, node // 2))[[node % 2]]
        )

    def is_valid_split(left, right):
        return (
            min(left.sum(), right.sum()) >= forest.min_leaf
            and (left + right).sum() >= forest.min_split
        )

    def build_tree(tree):
        weights = params.weights(block, np.arange(len(block.key)), tree)
        return reference_tree_splits(
            block.bins,
            np.eye(3)[block.class_no] * weights[:, None],
            lambda node: params.candidates(tree, path_hash(tree, node))[:, 0],
            lambda counts: (counts**2).sum() / counts.sum(),
            is_valid_split,
            forest.max_depth,
            np.flatnonzero(weights),
        )

    return [build_tree(np.array([tree])) for tree in range(forest.trees)]


def reference_probabilities(trees, edges):
    counts = np.array(
        [lookup_leaf_stats(tree, to_bins(POINTS, edges)) for tree in trees]
    )
    return (
        (counts / counts.sum(axis=2, keepdims=True))
        .astype(np.float32)
        .mean(axis=0, dtype=float)
    )


def assert_same_trees(model, trees):
    actual = {
        (row.tree, row.node): (row.feature, row.last_left, row.gain)
        for row in model.nodes().collect()
    }
    assert actual == {
        (tree_id, node): (feature, last_left, pytest.approx(gain, rel=1e-4, abs=1e-4))
        for tree_id, tree in enumerate(trees)
        for node, (feature, last_left, gain, _) in tree.items()
    }


def predict_probabilities(spark, model):
    rows = model.probabilities(training_set(spark).rows, "sample_id").collect()
    return np.array(
        [row.probabilities for row in sorted(rows, key=lambda row: row.sample_id)]
    )


@pytest.mark.parametrize(
    "forest",
    [
        Forest(6, 20),
        Forest(3, 3, min_leaf=7, bootstrap=False),
        Forest(3, 9, min_split=40),
        Forest(2, 0),
    ],
)
def test_each_node_uses_valid_split_with_max_gini_gain(spark, forest):
    datasets = BinnedSets.of([training_set(spark)])
    assert_same_trees(forest.fit_each(datasets)[0], reference_forest(forest, datasets))


def test_forest_is_independent_of_partitioning_and_other_datasets(spark, tiny_tasks):
    forest = Forest(trees=5, max_depth=4)
    single_dataset = BinnedSets.of([training_set(spark, FOLD != 1)])
    datasets = BinnedSets.of(
        [
            training_set(spark, FOLD == 1),
            training_set(spark, np.flatnonzero(FOLD != 1)[::-1]),
        ]
    )
    model = forest.fit_each(datasets)[1]
    trees = reference_forest(forest, single_dataset)
    assert_same_trees(model, trees)
    assert predict_probabilities(spark, model) == pytest.approx(
        reference_probabilities(trees, single_dataset.edges[0]), abs=1e-6
    )


@pytest.mark.parametrize("large_rows", [0, 40])
def test_trees_with_common_prefix_share_large_nodes_and_match_reference(
    spark, monkeypatch, large_rows
):
    monkeypatch.setattr(gini, "LARGE_ROWS", large_rows)
    learners = [
        Forest(2, depth, min_leaf, bootstrap=bootstrap)
        for bootstrap in (True, False)
        for depth, min_leaf in ((9, 1), (7, 4))
    ]
    datasets = BinnedSets.of([training_set(spark)])
    original_count = gini.TreeParams.count
    row_counts = []
    monkeypatch.setattr(
        gini.TreeParams,
        "count",
        lambda *args: row_counts.append(len(args[2])) or original_count(*args),
    )
    block, (params, _), low = (
        Block.of(*datasets.blocks.collect()),
        merge_tree_params(learners, datasets),
        np.zeros((8, 4), np.int8),
    )
    roots = {
        "tree": np.arange(8),
        "node": np.ones(8, int),
        "path": root_path_hashes(params.seed),
    }
    open_nodes = pa.table(
        roots | {"low": to_list_array(low), "high": to_list_array(low + (BINS - 1))}
    )
    subtrees_df = spark.createDataFrame(
        pa.concat_tables(
            subtrees.stored() for subtrees in params.finish(block, open_nodes)
        )
    )
    expected = [
        tree for forest in learners for tree in reference_forest(forest, datasets)
    ]
    model = tree_model.TreeModel(3, False, datasets.edges[0], subtrees_df)
    assert_same_trees(model, expected)
    assert predict_probabilities(spark, model) == pytest.approx(
        reference_probabilities(expected, datasets.edges[0]), abs=1e-6
    )
    joint_row_count = sum(row_counts)
    row_counts.clear()
    for tree in range(8):
        list(params.finish(block, open_nodes[tree : tree + 1]))
    assert joint_row_count < 0.7 * sum(row_counts)


def test_rows_per_task_are_bounded(spark, tiny_tasks):
    datasets = BinnedSets.of([training_set(spark)])
    subtree_tasks = next(
        forests.grow(datasets, merge_tree_params([Forest(trees=20)], datasets)[0])
    ).ripe
    sizes = (
        subtree_tasks.meet(
            lambda block, _: pa.table({"rows": [len(block.key)]}), "rows long"
        )
        .toPandas()
        .rows
    )
    assert len(sizes) > 5 and sizes.max() <= 3 * lots.SUBTREE_ROWS


def test_bootstrap_weights_are_poisson_distributed(spark):
    datasets = BinnedSets.of([training_set(spark)])
    block, (params, _) = Block.of(*datasets.blocks.collect()), merge_tree_params(
        [Forest()], datasets
    )
    weights = params.weights(
        block, np.tile(np.arange(600), 100), np.arange(100).repeat(600)
    )
    assert [weights.mean(), weights.var(), (weights == 0).mean()] == pytest.approx(
        [1, 1, 1 / np.e], abs=0.03
    )


@pytest.mark.parametrize("task_rows", [10, 450, 10_000])
def test_boosting_takes_optimal_newton_steps_for_any_task_size(
    spark, monkeypatch, tiny_tasks, task_rows
):
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", task_rows)
    model = Boosting(iterations=2, max_depth=4, rate=0.5, settled=1e-9).fit(
        training_set(spark)
    )
    bins = to_bins(POINTS, model.edges)
    margins = np.zeros((3, 600), np.float32)
    trees = []
    split_criteria = (
        lambda _: range(4),
        lambda sums: sums[0] ** 2 / (sums[1] + 1),
        lambda *sides: min(np.array(sides).T[1]) >= 1,
    )
    for class_no in [0, 1, 2] * 2:
        prob = 1 / (1 + 2 * np.exp(-margins[class_no].astype(float)))
        grad_hess = (
            np.ceil(
                np.column_stack([(LABELS == class_no) - prob, prob * (1 - prob)])
                * 2**20
            )
            / 2**20
        )
        trees.append(
            reference_tree_splits(bins, grad_hess, *split_criteria, 4, np.arange(600))
        )
        gradient, hessian = lookup_leaf_stats(trees[-1], bins).T
        margins[class_no] += (0.5 * gradient / (hessian + 1)).astype(np.float32)
    assert_same_trees(model, trees)
    probs = 1 / (1 + 2 * np.exp(-margins.T))
    assert predict_probabilities(spark, model) == pytest.approx(
        probs / probs.sum(axis=1, keepdims=True), abs=1e-5
    )


def test_boosting_sampling_is_independent_of_partitioning_and_other_datasets(
    spark, request
):
    learner = Boosting(iterations=3, max_depth=3, settled=0.9)
    baseline = learner.fit(training_set(spark, FOLD != 1))
    request.getfixturevalue("tiny_tasks")
    datasets = [
        training_set(spark, [0]),
        training_set(spark, np.flatnonzero(FOLD != 1)[::-1]),
    ]
    assert sorted(
        learner.fit_each(BinnedSets.of(datasets))[1].subtrees.collect()
    ) == sorted(baseline.subtrees.collect())


def test_boosting_persists_sampled_rows_compactly_and_not_per_level(spark, monkeypatch):
    learner = Boosting(iterations=1, max_depth=5)
    datasets = BinnedSets.of([training_set(spark)])
    single_task_model = learner.fit_each(datasets)[0]
    original_persist = RDD.persist
    persisted = []
    monkeypatch.setattr(boosting, "SUBTREE_ROWS", 10)
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: persisted.append(rdd) or original_persist(rdd, level),
    )
    assert sorted(learner.fit_each(datasets)[0].subtrees.collect()) == sorted(
        single_task_model.subtrees.collect()
    )
    sampled = persisted[-1].first()
    assert len(persisted) == 2 and sum(column.nbytes for column in sampled) == (
        datasets.width + 12
    ) * len(sampled[0])


def test_identical_points_with_different_labels_stay_in_one_leaf(spark):
    model = Forest(trees=1, bootstrap=False).fit(
        training_set(spark, points=np.ones((600, 2)))
    )
    (leaf,) = model.subtrees.collect()
    assert leaf.node == [1] and leaf.vote_value == pytest.approx(
        np.bincount(LABELS) / 600
    )


def test_serialized_task_size_does_not_grow_with_forest_size(
    spark, small, medium, monkeypatch
):
    original_dumps = cloudpickle.dumps
    max_pickle_sizes = []
    node_counts = []

    def dumps_spy(*args):
        pickled = original_dumps(*args)
        max_pickle_sizes[-1] = max(max_pickle_sizes[-1], len(pickled))
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", dumps_spy)
    for data_dir in (small, medium):
        max_pickle_sizes.append(0)
        samples = filter_complete_samples(read_samples(spark, data_dir))
        fitted = Classifier.fit(samples, Forest(trees=20))
        fitted.predict(samples)
        node_counts.append(fitted.model.nodes().count())
    assert (
        node_counts[1] > 3 * node_counts[0]
        and max_pickle_sizes[1] <= 1.02 * max_pickle_sizes[0] < 100_000
    )


@pytest.mark.parametrize("settings", [{"trees": 0}, {"max_depth": 62}, {"min_leaf": 0}])
def test_rejects_invalid_forest_settings(settings):
    with pytest.raises(ValueError, match="A forest needs"):
        Forest(**settings)
