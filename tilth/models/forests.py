"""Distributed random forests that are trained and stored on the executors.

The open (not yet split) nodes of all trees are held in a DataFrame. At each level, tasks build histograms by node,
candidate feature, class and bin; Spark aggregates them, and other tasks derive the splits and the next open nodes.
Once a node fits in one task, its rows are shuffled there and its subtree is built locally. When many oversized nodes
remain, their rows are also repartitioned by node, so no task ever processes more than a few nodes per tree.
Rows are shuffled in batches (waves), and each wave's files are freed before the next, so disk usage is a small multiple
of the input regardless of the number of trees. The driver holds the parameters, bin edges and one wave's node bounds.

Results do not depend on partitioning, on where a subtree is built or on task retries,
and a forest with fewer trees or a lower depth is an exact prefix of a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.models.binning import BINS, BinnedSets, Block, iter_box_masks
from tilth.models.encoding import TrainingSet
from tilth.models.gini import (
    TreeParams,
    child_path_hashes,
    class_proportions,
    root_path_hashes,
)
from tilth.models.lots import BUCKET_COLUMNS, NodeBuckets
from tilth.models.tree_model import TreeModel
from tilth.models.trees import MAX_DEPTH, SUBTREE_SCHEMA, TreeBuilder, Subtrees
from tilth.operators.passes import batch_by_size, to_list_array, to_matrix
from tilth.sources.storage import held, settle

# Minimum number of levels split from aggregated histograms, so each tree has several subtrees to spread over tasks.
HISTOGRAM_LEVELS = 2
# Minimum number of levels before large nodes are repartitioned; they must also fill a quarter of a level that deep.
LEVELS_PER_DEAL = 6
_NODE_BATCH_SIZE = 512
# Approximate number of histogram counts a task emits per batch, regardless of the number of open nodes.
COUNT_BATCH_SIZE = 2**15
_CHILDREN_SCHEMA = "children array<struct<node long, path long, rows long, low array<byte>, high array<byte>>>"


def _build_histograms(
    rules: TreeParams, block: Block, buds: pa.Table
) -> Iterator[pa.Table]:
    """Count the block's rows for each open node in ``buds`` by ``cell`` (candidate feature slot, class and bin)."""
    tree = buds["tree"].to_numpy()
    candidates = rules.candidates(tree, buds["path"].to_numpy()).T.tolist()

    def iter_node_histograms() -> Iterator[tuple[np.ndarray, ...]]:
        for shared in rules.limbs(block, buds):
            _, counts = rules.count(block, shared.drawn, candidates[shared.buds[0]])
            cells = np.flatnonzero(counts)
            yield from (
                (np.full(len(cells), idx), cells, counts.take(cells).astype(np.int64))
                for idx in shared.buds
            )

    for batch in batch_by_size(
        iter_node_histograms(), lambda histogram: len(histogram[0]), COUNT_BATCH_SIZE
    ):
        node_idx, cell, row_counts = map(np.concatenate, zip(*batch))
        yield pa.table(
            {
                "tree": tree[node_idx],
                "node": buds["node"].take(node_idx),
                "cell": cell,
                "rows": row_counts,
            }
        )


def _split_nodes(rules: TreeParams, buds: pa.Table) -> pa.Table:
    """Split open nodes using their aggregated ``counts``. Return single-node subtrees with candidate ``children``."""
    tree, node, paths = (buds[name].to_numpy() for name in ("tree", "node", "path"))
    node_idx = np.repeat(
        np.arange(len(buds)), pc.list_value_length(buds["counts"]).to_numpy()
    )
    cell, counts = (
        column.to_numpy() for column in pc.list_flatten(buds["counts"]).flatten()
    )
    slot, class_no, bin_no = np.unravel_index(
        cell, (rules.slots.max(), rules.classes, BINS)
    )
    group_node, group_class = np.divmod(
        np.arange(len(buds) * rules.classes), rules.classes
    )
    group = node_idx * rules.classes + class_no
    candidates = rules.candidates(tree, paths)
    order = np.argsort(cells := (slot * len(group_node) + group) * BINS + bin_no)
    feature, split_bin, gain = rules.best_splits(
        tree, candidates, group_node, cells[order], counts[order].astype(float)
    )

    row_counts = np.bincount(node_idx, counts * (slot == 0))
    builder = TreeBuilder(node)
    votes = class_proportions(
        group_node,
        group_class,
        np.bincount(group, counts * (slot == 0), len(group_node)),
        len(buds),
    )
    builder.add_level(
        feature, split_bin, gain * rules.may_split(tree, node, row_counts), *votes
    )

    goes_left = (slot == (candidates == feature).argmax(axis=0)[node_idx]) & (
        bin_no <= split_bin[node_idx]
    )
    left_counts = np.bincount(node_idx, counts * goes_left)
    left_idx = 2 * np.arange(len(buds))
    low, high = (to_matrix(buds[name]).repeat(2, axis=0) for name in ("low", "high"))
    high[left_idx, feature.astype(int)], low[left_idx + 1, feature.astype(int)] = (
        split_bin,
        split_bin + 1,
    )
    children = {
        "node": (2 * node[:, None] + np.arange(2)).ravel(),
        "path": child_path_hashes(paths).astype(np.int64),
        "rows": np.column_stack([left_counts, row_counts - left_counts])
        .astype(np.int64)
        .ravel(),
        "low": to_list_array(low),
        "high": to_list_array(high),
    }
    child_pairs = pa.ListArray.from_arrays(
        np.append(left_idx, len(low)), pa.record_batch(children).to_struct_array()
    )
    splits = (
        Subtrees(buds, builder.trees()).stored().append_column("children", child_pairs)
    )
    return reduce(
        lambda table, name: table.append_column(name, buds[name]),
        BUCKET_COLUMNS,
        splits,
    )


def _split_level(rules: TreeParams, level: NodeBuckets) -> DataFrame:
    """Split the open nodes of one ``level``. Roots of trees with an empty bootstrap sample are omitted."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODE_BATCH_SIZE):
                yield from _split_nodes(
                    rules, pa.table(batch[start : start + _NODE_BATCH_SIZE])
                ).to_batches()

    keys = ["set_no", "tree", "node"]
    partial_counts = level.meet(
        partial(_build_histograms, rules), "tree long, node long, cell long, rows long"
    )
    totals = partial_counts.groupBy(*keys, "cell").agg(F.sum("rows").alias("rows"))
    histograms = (
        totals.repartition(level.tasks, *keys)
        .groupBy(keys)
        .agg(F.collect_list(F.struct("cell", "rows")))
    )
    schema = f"{SUBTREE_SCHEMA}, {_CHILDREN_SCHEMA}, {level.nodes.select(*BUCKET_COLUMNS).schema.toNullable().toDDL()}"
    return settle(
        histograms.toDF(*keys, "counts")
        .join(level.nodes.hint("merge"), keys)
        .mapInArrow(split_batches, schema)
    )


class GrowthStage(NamedTuple):
    """Several tree levels: nodes resolved from histograms (``decided``) and children that fit in one task (``ripe``).

    The ``ripe`` nodes are yielded in waves, and ``decided`` is set only for the first wave.
    """

    decided: NodeBuckets | None
    ripe: NodeBuckets


def grow(datasets: BinnedSets, rules: TreeParams) -> Iterator[GrowthStage]:
    """Split the nodes of all trees on all datasets, in one Spark job per level, until each node fits in one task.

    Materialize anything derived from a stage before requesting the next one, which may free the stage's rows.
    """
    low = np.zeros((len(rules.seed), datasets.width), np.int8)
    roots = {
        "tree": np.arange(len(low)),
        "node": np.ones(len(low), np.int64),
        "path": root_path_hashes(rules.seed).astype(np.int64),
        "low": to_list_array(low),
        "high": to_list_array(low + (BINS - 1)),
    }
    return _grow_stages(
        rules,
        NodeBuckets.of_roots(datasets, pa.table(roots)),
        len(low) * len(datasets.rows),
        1,
    )


def _grow_stages(
    rules: TreeParams, level: NodeBuckets, num_roots: int, start_depth: int
) -> Iterator[GrowthStage]:
    """Recursively yield all growth stages, starting from the ``num_roots`` open nodes of ``level``."""
    splits, small_nodes = [], []
    for depth in count(start_depth):
        splits.append(_split_level(rules, level))
        children = (
            splits[-1]
            .where(f"last_left[0] < {BINS}")
            .selectExpr(*BUCKET_COLUMNS, "tree", "inline(children)")
        )
        fits_in_task = F.col("rows") <= (
            level.subtree_rows if depth >= HISTOGRAM_LEVELS else 0
        )
        small_nodes.append(children.where(fits_in_task))
        level = replace(level, nodes=children.where(~fits_in_task))
        if depth >= HISTOGRAM_LEVELS:
            num_large = level.nodes.coalesce(1).count()
            if (
                not num_large
                or len(splits) >= LEVELS_PER_DEAL
                and 4 * num_large >= num_roots * 2**LEVELS_PER_DEAL
            ):
                break
    split_buckets, small_buckets = (
        replace(level, nodes=reduce(DataFrame.union, dfs))
        for dfs in (splits, small_nodes)
    )
    for wave_idx, wave in enumerate(small_buckets.waves()):
        yield GrowthStage(None if wave_idx else split_buckets, wave)
    for wave in level.waves() if num_large else ():
        with held(wave.blocks) as blocks:
            yield from _grow_stages(
                rules, replace(wave, blocks=blocks), wave.nodes.count(), depth + 1
            )


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. ``max_features`` is 'sqrt' or 'log2'.

    A node is split only if it has at least ``min_split`` rows and each child gets at least ``min_leaf``. Rows are
    weighted by their bootstrap counts.
    """

    trees: int = 100
    max_depth: int = 20
    min_leaf: int = 1
    max_features: str = "sqrt"
    bootstrap: bool = True
    min_split: int = 2

    def __post_init__(self) -> None:
        if self.trees < 1 or self.min_leaf < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs a tree, a row in each leaf and a depth from 0 to {MAX_DEPTH}."
            )

    def candidates(self, num_features: int) -> int:
        """Return the number of candidate features considered at each node."""
        return max(
            1,
            int(
                {"sqrt": math.sqrt, "log2": math.log2}[self.max_features](num_features)
            ),
        )

    def fit(self, training: TrainingSet) -> TreeModel:
        """Fit the forest, deleting the binned rows as soon as training finishes."""
        with ExitStack() as stack:
            return self.fit_each(
                BinnedSets.of(
                    [training], lambda blocks: stack.enter_context(held(blocks))
                )
            )[0]

    def fit_each(self, datasets: BinnedSets) -> list[TreeModel]:
        """Fit one forest per dataset, sharing the same passes over the data."""
        (params, _), columns, parts = (
            merge_tree_params([self], datasets),
            StructType.fromDDL(SUBTREE_SCHEMA).names,
            [],
        )

        def build_subtrees(block: Block, buds: pa.Table) -> Iterator[pa.Table]:
            return (subtrees.stored() for subtrees in params.finish(block, buds))

        for split_buckets, small_buckets in grow(datasets, params):
            if split_buckets:
                parts.append(
                    split_buckets.nodes.select(*columns, "set_no").coalesce(
                        small_buckets.tasks
                    )
                )
            parts.append(settle(small_buckets.meet(build_subtrees, SUBTREE_SCHEMA)))
        subtrees = reduce(DataFrame.union, parts)
        return [
            TreeModel(
                num_classes,
                False,
                datasets.edges[set_no],
                subtrees.where(F.col("set_no") == set_no).drop("set_no"),
            )
            for set_no, num_classes in enumerate(datasets.classes)
        ]


def merge_tree_params(
    forests: Sequence[Forest], datasets: BinnedSets
) -> tuple[TreeParams, np.ndarray]:
    """Deduplicate trees across ``forests``, keeping the greatest depth requested for each.

    Return the merged parameters and a forest-by-tree membership mask.
    """
    max_depths: dict[tuple, int] = {}
    forest_trees = []
    for forest in forests:
        config = (
            forest.min_leaf,
            forest.min_split,
            forest.candidates(datasets.width),
            forest.bootstrap,
        )
        forest_trees.append({(seed, *config) for seed in range(forest.trees)})
        max_depths |= {
            tree: max(forest.max_depth, max_depths.get(tree, 0))
            for tree in sorted(forest_trees[-1])
        }
    seed, *config_arrays = map(np.array, zip(*max_depths))
    params = TreeParams(
        datasets.width,
        max(datasets.classes),
        seed,
        np.array(list(max_depths.values())),
        *config_arrays,
    )
    return params, np.array(
        [[tree in members for tree in max_depths] for members in forest_trees]
    )
