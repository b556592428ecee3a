"""One-vs-rest gradient-boosted trees, fitted with Newton steps.

All trees in a round are grown together. The sampled rows are stored once and routed from the roots again for each
level. Tasks sum gradients and Hessians by node, feature and bin, but only for the lighter sibling (the one with the
smaller Hessian sum); the other sibling's histogram is obtained by subtraction from the parent's. Spark merges the
histograms by tree and finds the best splits on the executors. Once every node fits in a task, the rows are shuffled
by node and the remaining levels are grown locally.

Margins are stored with their blocks and checkpointed every few rounds. At the same interval the trees, whose size
depends only on the depth, are flushed from the driver to a table.

Fitting takes hundreds of short passes, for which query planning would cost more than execution, so these passes
use RDDs. RDD elements are plain tuples, because a class would be pickled along with each instance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, zip_longest
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tilth.functions.draws import splitmix64
from tilth.models.binning import BINS, BinnedSets, Block
from tilth.models.encoding import TrainingSet
from tilth.models.tree_model import TreeModel
from tilth.models.trees import (
    MIN_GAIN,
    PAIR_BATCH_SIZE,
    TreeBuilder,
    Splits,
    Subtrees,
    Trees,
    center_split_in_gap,
)
from tilth.operators.passes import split_into_chunks, raise_malloc_thresholds, freeze_gc
from tilth.sources.storage import checkpoint

ROUNDS_PER_CHECKPOINT = 10
# Maximum sampled rows for a node to be grown within one task. Also the approximate total row limit of such a task.
SUBTREE_ROWS = 2**19
# Minimum Hessian sum for a child node. Also the L2 regularisation term in a leaf's Newton step.
MIN_HESSIAN = 1.0
# Gradients are rounded to multiples of this, which makes their sums independent of the order of addition.
# The rounded values are exactly representable in float32.
_QUANTIZATION_STEP = 2.0**-20
# Minimum number of rows or histograms that justifies a separate task.
_LEAST_ROWS, _LEAST_HISTOGRAMS = 2**12, 2**11
# Number of (row, tree) pairs routed at a time, sized to fit in the CPU cache.
_CACHE_CHUNK_PAIRS = 2**14


class _LevelSplits(NamedTuple):
    """The best split for each node of a level.

    ``chosen`` holds the feature, last left bin and gain. ``sides`` holds each child's gradient and Hessian sums.
    """

    chosen: np.ndarray
    sides: np.ndarray

    @classmethod
    def best(cls, histograms: np.ndarray) -> _LevelSplits:
        """Find the best splits from histograms indexed by node, statistic (gradient or Hessian), feature and bin."""
        left = histograms.swapaxes(0, 1).cumsum(axis=3)
        total = left[:, :, :1, -1:]
        right = total - left
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + MIN_HESSIAN) for sums in (left, right, total)
        )
        gains = (left_score + right_score - parent_score) * (
            np.minimum(left[1], right[1]) >= MIN_HESSIAN
        )
        best_idx = np.arange(len(gains)), *np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1), BINS
        )
        chosen = (
            best_idx[1],
            center_split_in_gap(left[1, best_idx[0], best_idx[1]], best_idx[2]),
            gains[best_idx],
        )
        return cls(
            np.column_stack(chosen),
            np.stack([left[:, *best_idx].T, right[:, *best_idx].T], axis=1),
        )

    @classmethod
    def without_rows(cls, nodes: int) -> _LevelSplits:
        return cls(np.zeros((nodes, 3)), np.zeros((nodes, 2, 2)))

    @classmethod
    def joined(cls, parts: Iterable[tuple | None]) -> _LevelSplits:
        return cls(*map(np.concatenate, zip(*filter(None, parts))))

    @property
    def split(self) -> np.ndarray:
        return self.chosen[:, 2] > MIN_GAIN

    @property
    def lighter(self) -> np.ndarray:
        """The side with the smaller Hessian sum, for each split node."""
        return self.sides[self.split, :, 1].argmin(axis=1)

    def of_children(
        self, parent_hist: np.ndarray, lighter_hist: np.ndarray
    ) -> np.ndarray:
        """Return the histograms of all children, deriving each heavier child's as parent minus lighter child."""
        hist = np.empty((2 * len(lighter_hist), *parent_hist.shape[1:]))
        left = 2 * np.arange(len(lighter_hist))
        hist[left + self.lighter], hist[left + 1 - self.lighter] = (
            lighter_hist,
            parent_hist[self.split] - lighter_hist,
        )
        return hist


class _SampledRows(NamedTuple):
    """The rows sampled for a round, with one entry per (row, tree) pair.

    Each entry has its current ``node``, its feature ``bins``, and its gradient and Hessian in ``slopes``.
    """

    node: np.ndarray
    bins: np.ndarray
    slopes: np.ndarray

    def moved_to(self, node: np.ndarray) -> _SampledRows:
        """Assign each row to a new ``node``, dropping rows whose new node index is negative."""
        indices = np.flatnonzero(node >= 0)
        return _SampledRows(
            node.take(indices),
            self.bins.take(indices, axis=0),
            self.slopes.take(indices, axis=0),
        )

    def descended(self, *levels: _LevelSplits) -> _SampledRows:
        """Route rows through consecutive ``levels`` to the last level's children, dropping rows in unsplit nodes."""
        combined = _LevelSplits.joined(levels)
        (feature, last_left_bin, _), is_split = combined.chosen.T, combined.split
        child = np.where(
            is_split,
            len(levels[0].chosen) + 2 * np.cumsum(is_split) - 2,
            np.arange(len(is_split)),
        )
        splits = Splits(feature, np.where(is_split, last_left_bin, BINS), child)
        node = np.empty_like(self.node)
        for start in range(0, len(node), _CACHE_CHUNK_PAIRS):
            chunk = slice(start, start + _CACHE_CHUNK_PAIRS)
            node[chunk] = splits.descend(
                self.bins[chunk],
                self.node[chunk],
                np.arange(len(node[chunk])),
                len(levels),
            )
        node -= len(is_split)
        return self._replace(node=node) if is_split.all() else self.moved_to(node)

    def histograms(self, nodes: int) -> np.ndarray:
        node_offsets = self.node * np.int64(BINS)
        derivatives = np.ascontiguousarray(self.slopes.T, float)
        flat_indices = (node_offsets + values for values in self.bins.T)
        sums = [
            [np.bincount(idx, weights, nodes * BINS) for weights in derivatives]
            for idx in flat_indices
        ]
        return np.reshape(sums, (len(sums), 2, nodes, BINS)).swapaxes(0, 2)

    def of_lighter(self, parents: _LevelSplits) -> np.ndarray:
        """Build the histogram of the lighter child of each split node."""
        pair, lighter = self.node >> 1, parents.lighter
        return self.moved_to(
            np.where(lighter.take(pair) == self.node & 1, pair, -1)
        ).histograms(len(lighter))


def _advance_round(
    number: int,
    settled: float,
    last_round: tuple[Splits, np.ndarray, int] | None,
    state: tuple,
) -> tuple:
    """Add the previous round's leaf values, if any, to a block's margins and sample the rows for round ``number``.

    ``state`` is a tuple of (index of the set's first tree, block, margins by class, sampled rows).
    """
    raise_malloc_thresholds()
    freeze_gc()
    (first_tree, (bins, class_no, key), margins, _), parts = state, []
    margins = margins.copy()
    rows = np.arange(len(key))
    for classes in split_into_chunks(
        np.arange(len(margins)), max(1, PAIR_BATCH_SIZE // len(rows))
    ):
        if last_round:
            splits, leaf_values, depth = last_round
            roots = np.repeat(first_tree + classes, len(rows))
            leaves = splits.descend(bins, roots, np.tile(rows, len(classes)), depth)
            margins[classes] += leaf_values.take(leaves).reshape(len(classes), -1)
        # At margin 0 all classes are equally likely.
        prob = 1 / (
            1
            + max(len(margins) - 1, 1)
            * np.exp(-margins[classes].clip(-50, 50).astype(float))
        )
        gradient = (class_no == classes[:, None]) - prob
        sample_prob = np.minimum(np.abs(gradient) / settled, 1)
        sampled = np.flatnonzero(
            splitmix64(key, number * len(margins) + classes[:, None])
            < sample_prob * 2.0**64
        )
        (tree, row), prob = np.divmod(sampled, len(rows)), prob.take(sampled)
        derivatives = (
            np.column_stack([gradient.take(sampled), prob * (1 - prob)])
            / sample_prob.take(sampled)[:, None]
        )
        derivatives = (
            np.ceil(derivatives / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        ).astype(np.float32)
        parts.append(
            (
                (first_tree + classes[tree]).astype(np.int32),
                bins.take(row, axis=0),
                derivatives,
            )
        )
    return *state[:2], margins, tuple(map(np.concatenate, zip(*parts)))


def _apply_splits(levels: tuple[_LevelSplits, ...], drawn: tuple) -> tuple:
    return tuple(_SampledRows(*drawn).descended(*levels))


def _node_slices_by_tree(tree_of_node: np.ndarray) -> dict[int, slice]:
    trees, starts, counts = np.unique(
        tree_of_node, return_index=True, return_counts=True
    )
    return {
        int(tree): slice(start, start + count)
        for tree, start, count in zip(trees, starts, counts)
    }


def _build_histograms(
    tree_of_node: np.ndarray, parents: _LevelSplits | None, drawn: tuple
) -> Iterator[tuple[int, tuple]]:
    """Yield (node row counts, root or lighter-child histograms, parent histogram placeholder), keyed by tree."""
    drawn = _SampledRows(*drawn)
    row_counts = np.bincount(drawn.node, minlength=len(tree_of_node))
    stride = 2 if parents else 1
    histograms = (
        drawn.of_lighter(parents) if parents else drawn.histograms(len(row_counts))
    )
    for tree, node_slice in _node_slices_by_tree(tree_of_node).items():
        if row_counts[node_slice].any():
            yield tree, (
                row_counts[node_slice],
                histograms[node_slice.start // stride : node_slice.stop // stride],
                0,
            )


def _merge_histograms(left: tuple, right: tuple) -> tuple:
    return tuple(map(np.add, left, right))


def _aggregate_histograms(
    drawn: RDD,
    tree_of_node: np.ndarray,
    previous: tuple[RDD, dict[int, _LevelSplits]] | None,
) -> RDD:
    """Aggregate node row counts and histograms by tree.

    ``previous`` holds the previous level's aggregates and its splits by tree, or is None at the root level.
    """
    num_tasks = min(
        tree_of_node[-1] + 1,
        math.ceil(drawn.getNumPartitions() * len(tree_of_node) / _LEAST_HISTOGRAMS),
    )
    if previous is None:
        partials = drawn.flatMap(partial(_build_histograms, tree_of_node, None))
        return partials.reduceByKey(_merge_histograms, int(num_tasks), int).map(
            lambda sums: (sums[0], *sums[1][:2])
        )
    prev_rdd, levels = previous
    partials = drawn.flatMap(
        partial(_build_histograms, tree_of_node, _LevelSplits.joined(levels.values()))
    )
    parents = prev_rdd.filter(lambda sums: levels[sums[0]].split.any()).map(
        lambda sums: (sums[0], (0, 0, sums[2]))
    )

    def add_siblings(
        tree: int, rows: np.ndarray, lighter_hist: np.ndarray, parent_hist: np.ndarray
    ) -> tuple:
        return tree, rows, levels[tree].of_children(parent_hist, lighter_hist)

    return (
        partials.union(parents)
        .reduceByKey(_merge_histograms, int(num_tasks), int)
        .map(lambda kv: add_siblings(kv[0], *kv[1]))
    )


def _find_best_splits(sums: tuple) -> tuple:
    tree, row_counts, histograms = sums
    return tree, row_counts, tuple(_LevelSplits.best(histograms))


def _split_rows_by_bucket(
    firsts: np.ndarray, drawn: tuple
) -> Iterator[tuple[int, tuple]]:
    """Group rows into buckets of consecutive nodes starting at ``firsts``, renumbering each bucket's nodes from 0."""
    bucket_ids = np.searchsorted(firsts, drawn[0], side="right") - 1
    order = np.argsort(bucket_ids, kind="stable")
    for bucket, rows in enumerate(
        np.split(order, np.cumsum(np.bincount(bucket_ids))[:-1])
    ):
        node, bins, derivatives = (column.take(rows, axis=0) for column in drawn)
        if len(rows):
            yield bucket, (node - int(firsts[bucket]), bins, derivatives)


def _grow_bucket(
    depth: int, nodes: np.ndarray, lot: int, parts: Iterable[tuple[int, tuple]]
) -> Iterator[list[tuple]]:
    """Grow up to ``depth`` more levels for the nodes in bucket ``lot``. ``parts`` must contain all of their rows."""
    raise_malloc_thresholds()
    freeze_gc()
    levels = [_LevelSplits.without_rows(nodes[lot])]
    if columns := list(zip(*(part for _, part in parts))):
        sampled = _SampledRows(*map(np.concatenate, columns))
        levels = [_LevelSplits.best(histograms := sampled.histograms(nodes[lot]))]
    while len(levels) < depth and levels[-1].split.any():
        sampled = sampled.descended(levels[-1])
        histograms = levels[-1].of_children(histograms, sampled.of_lighter(levels[-1]))
        levels.append(_LevelSplits.best(histograms))
    yield list(map(tuple, levels))


def _grow_levels_by_bucket(
    drawn: RDD, rows: np.ndarray, depth: int
) -> Iterator[_LevelSplits]:
    """Partition rows by node bucket and grow up to ``depth`` levels locally. ``rows`` bounds each node's row count."""
    bucket_size = np.clip(
        rows.sum() // drawn.context.defaultParallelism + 1, _LEAST_ROWS, SUBTREE_ROWS
    )
    _, starts, counts = np.unique(
        (np.cumsum(rows) - rows) // bucket_size, return_index=True, return_counts=True
    )
    buckets = drawn.flatMap(partial(_split_rows_by_bucket, starts)).partitionBy(
        len(starts), int
    )
    return map(
        _LevelSplits.joined,
        zip_longest(
            *buckets.mapPartitionsWithIndex(
                partial(_grow_bucket, depth, counts)
            ).collect()
        ),
    )


def _grow_levels(drawn: RDD, rows: np.ndarray, depth: int) -> Iterator[_LevelSplits]:
    """Yield the splits for up to ``depth`` levels. ``rows`` is an upper bound on each tree's sampled row count."""
    tree_of_node = np.arange(len(rows))
    previous = None
    root_rdd = drawn
    grown_levels = ()
    splits_by_tree = dict.fromkeys(range(len(rows)), _LevelSplits.without_rows(1))
    while depth and rows.max(initial=0) > SUBTREE_ROWS:
        hist_rdd = _aggregate_histograms(drawn, tree_of_node, previous)
        results = [
            (tree, counts, _LevelSplits(*best))
            for tree, counts, best in sorted(hist_rdd.map(_find_best_splits).collect())
        ]
        splits_by_tree |= {tree: best for tree, _, best in results}
        yield (level := _LevelSplits.joined(splits_by_tree.values()))
        grown_levels = (*grown_levels, level)
        depth = depth - 1
        rows = np.concatenate(
            [rows[:0], *(counts[best.split] for _, counts, best in results)]
        ).repeat(2)
        tree_of_node = np.repeat(tree_of_node[level.split], 2)
        previous = (hist_rdd, splits_by_tree)
        splits_by_tree = {}
        if depth and rows.max(initial=0) > SUBTREE_ROWS and not root_rdd.is_cached:
            # Cache the sampled rows separately so the remaining passes do not have to read the margins as well.
            root_rdd.persist(StorageLevel.MEMORY_AND_DISK)
        drawn = root_rdd.map(partial(_apply_splits, grown_levels))
    if depth and len(rows):
        yield from _grow_levels_by_bucket(drawn, rows, depth)
    if root_rdd.is_cached:
        root_rdd.unpersist()


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees.

    Rows with an absolute gradient below ``settled`` are sampled with probability proportional to it and weighted by
    the inverse probability. This keeps the sums unbiased and focuses the work on poorly fitted rows.
    """

    iterations: int = 100
    max_depth: int = 10
    rate: float = 0.1
    settled: float = 0.1

    def __post_init__(self) -> None:
        if self.iterations < 1 or self.max_depth < 1:
            raise ValueError("Boosting needs a round, and trees with a split.")

    def fit(self, training: TrainingSet) -> TreeModel:
        return self.fit_each(BinnedSets.of([training]))[0]

    def fit_each(self, datasets: BinnedSets) -> list[TreeModel]:
        """Fit one ensemble per training set, sharing the passes over the data."""
        spark = datasets.blocks.sparkSession
        classes = datasets.classes
        tree_dfs = []
        buffer = []
        set_no = np.repeat(np.arange(len(classes)), classes)
        class_no = np.concatenate(list(map(np.arange, classes)))
        for round_no, trees in enumerate(self._rounds(datasets, class_no)):
            subtrees = Subtrees.whole(
                round_no * np.take(classes, set_no) + class_no, datasets.width, trees
            )
            buffer.append(subtrees.stored().append_column("set_no", pa.array(set_no)))
            if len(buffer) == ROUNDS_PER_CHECKPOINT or round_no + 1 == self.iterations:
                tree_dfs.append(
                    checkpoint(
                        spark.createDataFrame(pa.concat_tables(buffer)).coalesce(1)
                    )
                )
                buffer = []
        all_trees_df = reduce(DataFrame.union, tree_dfs)
        return [
            TreeModel(
                num_classes,
                True,
                datasets.edges[i],
                all_trees_df.where(F.col("set_no") == i).drop("set_no"),
            )
            for i, num_classes in enumerate(classes)
        ]

    def _rounds(
        self, datasets: BinnedSets, class_of_tree: np.ndarray
    ) -> Iterator[Trees]:
        """Yield each round's trees, ordered by training set and class."""
        classes, last_round = datasets.classes, None

        def init_states(partition: Iterable[Row]) -> Iterator[tuple]:
            for (set_no, _), chunks in groupby(partition, itemgetter("set_no", "part")):
                block = Block.of(*chunks)
                yield sum(classes[:set_no]), block[:3], np.zeros(
                    (classes[set_no], len(block.key)), np.float32
                ), None

        states = datasets.blocks.rdd.mapPartitions(init_states)
        for round_no in range(self.iterations):
            prev_states = states
            advance = partial(_advance_round, round_no, self.settled, last_round)
            states = prev_states.map(advance).persist(StorageLevel.MEMORY_AND_DISK)
            if round_no % ROUNDS_PER_CHECKPOINT == 0:
                states.checkpoint()
            yield (
                trees := self._grow(
                    states.map(itemgetter(-1)),
                    np.repeat(datasets.rows, classes),
                    class_of_tree,
                )
            )
            last_round = trees.splits(), trees.vote_value, self.max_depth
            prev_states.unpersist()
        states.unpersist()

    def _grow(self, drawn: RDD, rows: np.ndarray, class_of_tree: np.ndarray) -> Trees:
        """Grow the trees for one round. ``rows`` holds the size of each tree's training set."""
        builder = TreeBuilder(np.ones(len(class_of_tree), np.int64))

        def add_level(chosen: np.ndarray, sums: np.ndarray) -> None:
            leaf_values = self.rate * sums[:, 0] / (sums[:, 1] + MIN_HESSIAN)
            builder.add_level(
                *chosen.T,
                np.ones(len(leaf_values)),
                class_of_tree[builder.frontier],
                leaf_values,
            )

        for level in _grow_levels(drawn, rows, self.max_depth):
            add_level(level.chosen, level.sides.sum(axis=1))
        add_level(
            np.zeros((len(builder.frontier), 3)),
            level.sides[level.split].reshape(-1, 2),
        )
        return builder.trees()
