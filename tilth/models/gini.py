"""Split selection for random forests: maximise the Gini decrease over candidate features, using class histograms.

Bootstrap weights are hashed from the row and the tree, and candidate features from the node's path. A node's
split therefore depends only on its rows, and not on whether Spark or a single task aggregated their counts.

Trees that differ only in their stopping criteria sample the same rows and features, so they share their top nodes.
A large shared node is counted and partitioned once. Large nodes are processed individually, and small ones in batches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tilth.functions.draws import splitmix64
from tilth.models.binning import BINS, CACHE_CHUNK_ROWS, Block
from tilth.models.trees import TreeBuilder, Subtrees, Trees, gather, center_split_in_gap
from tilth.operators.passes import batch_by_size, to_matrix

# Target row count for a batch of subtrees built together. Nodes with more than LARGE_ROWS rows count as large.
_ROW_BATCH_SIZE = 2**20
LARGE_ROWS = 2**11
# Target size (rows times feature slots) for a batch of small nodes, to amortize the fixed cost of their last levels.
_VALUE_BATCH_SIZE = 2**18
_COMPACTION_THRESHOLD = 0.75
# Poisson(1) bootstrap: a row's weight is the number of these thresholds that its hash exceeds.
_POISSON_THRESHOLDS = (
    np.cumsum([1 / math.e / math.factorial(k) for k in range(15)]) * 2.0**64
).astype(np.uint64)
_COMMON_DRAW_COUNTS = 4
# A sample is packed into one integer: its offset in the block's bins from this bit up, ``class * BINS + weight`` below.
_OFFSET_SHIFT = 24


def root_path_hashes(seeds: np.ndarray) -> np.ndarray:
    return splitmix64(np.zeros(1), seeds)


def child_path_hashes(paths: np.ndarray) -> np.ndarray:
    return splitmix64(paths[:, None], np.arange(2)).ravel()


def _expand_to_rows(group_values: np.ndarray, group: np.ndarray) -> np.ndarray:
    return gather(np.append(group_values, 0), group)


def class_proportions(
    group_node: np.ndarray, class_no: np.ndarray, rows: np.ndarray, nodes: int
) -> tuple[np.ndarray, ...]:
    """Convert row counts per (node, class) group into class proportions, in the sparse format used by ``Trees``."""
    nonzero = np.flatnonzero(rows)
    nonzero = nonzero[np.argsort(group_node[nonzero], kind="stable")]
    group_node = group_node[nonzero]
    rows = rows[nonzero]
    return (
        np.bincount(group_node, minlength=nodes),
        class_no[nonzero],
        rows / np.bincount(group_node, rows, nodes)[group_node],
    )


class SharedNode(NamedTuple):
    """A node shared by several subtrees. ``buds`` holds the subtree indices and ``drawn`` the node's packed samples."""

    buds: list[int]
    node: int
    path: int
    drawn: np.ndarray

    def work(self) -> int:
        return len(self.buds) * len(self.drawn)


def _unpack_samples(samples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack each sample into its offset in the block's bins, its class times ``BINS`` and its weight."""
    return (
        samples >> _OFFSET_SHIFT,
        samples & (2**_OFFSET_SHIFT - BINS),
        (samples & (BINS - 1)).astype(float),
    )


def _expand_shared_nodes(shared_nodes: list[SharedNode]) -> tuple[np.ndarray, ...]:
    """Return the shared node index, subtree index, node ID and path hash for each (shared node, subtree) pair."""
    subtree_lists, node_ids, paths, _ = zip(*shared_nodes)
    shared_idx = np.repeat(np.arange(len(shared_nodes)), list(map(len, subtree_lists)))
    subtree_idx = np.array(
        [idx for members in subtree_lists for idx in members], np.int32
    )
    return (
        shared_idx,
        subtree_idx,
        np.array(node_ids, np.int64)[shared_idx],
        np.array(paths, np.uint64)[shared_idx],
    )


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters indexed by tree number, for data with ``width`` features and ``classes`` classes.

    Trees with the same ``seed`` sample the same rows and features. Each node considers ``slots`` candidate features.
    """

    width: int
    classes: int
    seed: np.ndarray
    max_depth: np.ndarray
    min_leaf: np.ndarray
    min_split: np.ndarray
    slots: np.ndarray
    bootstrap: np.ndarray

    def weights(
        self, block: Block, row_idx: np.ndarray, tree: np.ndarray
    ) -> np.ndarray:
        """Return each row's sample weight. ``tree`` holds either one tree per row or a single tree for all rows."""
        weights = np.uint8(1)
        bootstrap = self.bootstrap.take(tree)
        if bootstrap.any():
            hashes = splitmix64(block.key.take(row_idx), self.seed.take(tree))
            counts = sum(
                (hashes > threshold).view(np.uint8)
                for threshold in _POISSON_THRESHOLDS[:_COMMON_DRAW_COUNTS]
            )
            tail_idx = np.flatnonzero(counts == _COMMON_DRAW_COUNTS)
            counts[tail_idx] = np.searchsorted(
                _POISSON_THRESHOLDS, hashes.take(tail_idx)
            )
            weights = (
                counts if bootstrap.all() else np.where(bootstrap, counts, weights)
            )
        return (weights * ~block.held_out.take(row_idx)).astype(np.int64)

    def candidates(self, tree: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Return each node's candidate features by slot. Nodes with fewer slots are padded with their last feature."""
        shuffled = np.argsort(splitmix64(paths[:, None], np.arange(2, 2 + self.width)))
        slot = np.minimum(np.arange(self.slots.max()), self.slots[tree, None] - 1)
        return np.ascontiguousarray(np.take_along_axis(shuffled, slot, axis=1).T)

    def may_split(
        self, tree: np.ndarray, node: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return (node >> self.max_depth[tree] == 0) & (
            rows >= np.maximum(2 * self.min_leaf, self.min_split)[tree]
        )

    def best_splits(
        self,
        tree: np.ndarray,
        candidates: np.ndarray,
        group_node: np.ndarray,
        cells: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return each node's best feature, last left bin and gain, given the ``counts`` of ascending ``cells``.

        Cells are indexed by slot, group and bin. A group is one class in one node; ``group_node`` maps it to that node.
        The best split maximises the sum of squared class counts divided by the row count, totalled over both children.
        """
        (num_slots, num_nodes), slot_group = candidates.shape, cells // BINS
        starts = np.flatnonzero(np.diff(slot_group, prepend=-1))
        lengths = np.diff(starts, append=len(cells))
        cumulative = np.cumsum(counts)
        left = cumulative - np.repeat((cumulative - counts).take(starts), lengths)
        right = np.repeat(cumulative.take(starts + lengths - 1), lengths) - cumulative
        split_idx = (
            np.arange(num_slots)[:, None] * (BINS * num_nodes) + group_node
        ).take(slot_group) + (cells - slot_group * BINS) * num_nodes
        deltas = counts, counts * (2 * left - counts), counts * (2 * right + counts)
        sums = np.reshape(
            [
                np.bincount(split_idx, delta, num_slots * BINS * num_nodes)
                for delta in deltas
            ],
            (3, num_slots, BINS, num_nodes),
        )
        for bin_no in range(1, BINS):
            sums[:, :, bin_no] += sums[:, :, bin_no - 1]
        left_counts, left_squares, removed_squares = sums
        row_counts = left_counts[0, -1]
        squares = left_squares[0, -1]
        right_counts = row_counts - left_counts
        gains = left_squares / np.maximum(left_counts, 1) + (
            squares - removed_squares
        ) / np.maximum(right_counts, 1)
        gains -= squares / row_counts
        gains *= np.minimum(left_counts, right_counts) >= self.min_leaf[tree]
        (slot, best_bin), node_idx = np.divmod(
            gains.reshape(-1, num_nodes).argmax(axis=0), BINS
        ), np.arange(num_nodes)
        split_bin = center_split_in_gap(left_counts[slot, :, node_idx], best_bin)
        return np.array(
            [candidates[slot, node_idx], split_bin, gains[slot, best_bin, node_idx]]
        )

    def limbs(self, block: Block, open_nodes: pa.Table) -> Iterator[SharedNode]:
        """Yield ``open_nodes`` with their samples from ``block``, merging identical nodes of trees that sample alike."""
        tree = open_nodes["tree"].to_numpy()
        nodes_by_key = defaultdict(list)
        node_ids = open_nodes["node"].to_pylist()
        paths = open_nodes["path"].to_numpy().astype(np.uint64).tolist()
        bounds = to_matrix(open_nodes["low"]), to_matrix(open_nodes["high"])
        for idx, key in enumerate(
            np.c_[
                self.seed[tree],
                self.bootstrap[tree],
                self.slots[tree],
                node_ids,
                *bounds,
            ]
        ):
            nodes_by_key[key.tobytes()].append(idx)

        def pack_samples(row_idx: np.ndarray, tree: np.ndarray) -> np.ndarray:
            weight = self.weights(block, row_idx, tree)
            return (
                row_idx * (self.width << _OFFSET_SHIFT)
                + block.class_no.take(row_idx) * BINS
                + weight
            ).compress(weight > 0)

        unique_idx = [members[0] for members in nodes_by_key.values()]
        chunk_size = 2 * CACHE_CHUNK_ROWS
        for first, members, rows in zip(
            unique_idx,
            nodes_by_key.values(),
            block.rows_in_boxes(open_nodes.take(unique_idx)),
        ):
            chunks = (
                pack_samples(rows[i : i + chunk_size], tree[[first]])
                for i in range(0, len(rows), chunk_size)
            )
            yield SharedNode(
                members,
                node_ids[first],
                paths[first],
                np.concatenate([rows[:0], *chunks]),
            )

    def count(
        self, block: Block, samples: np.ndarray, features: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each feature, return the bins of ``samples`` and their weighted histogram by class and bin."""
        flat_bins = block.bins.reshape(-1)
        num_cells = self.classes * BINS
        bins = np.empty((len(features), len(samples)), np.int8)
        counts = np.zeros((len(features), num_cells))
        for start in range(0, len(samples), CACHE_CHUNK_ROWS):
            row_offset, cell_offset, weight = _unpack_samples(
                samples[start : start + CACHE_CHUNK_ROWS]
            )
            for slot, feature in enumerate(features):
                bins[slot, start : start + CACHE_CHUNK_ROWS] = values = gather(
                    flat_bins[feature:], row_offset
                )
                counts[slot] += np.bincount(cell_offset + values, weight, num_cells)
        return bins, counts

    def finish(self, block: Block, open_nodes: pa.Table) -> Iterator[Subtrees]:
        """Build the complete subtrees rooted at ``open_nodes``. All of their rows must be in ``block``."""
        trees = open_nodes["tree"].to_numpy()
        for shared_nodes in batch_by_size(
            self.limbs(block, open_nodes), SharedNode.work, _ROW_BATCH_SIZE
        ):
            subtree_idx, parts, small_nodes = (
                np.sort(_expand_shared_nodes(shared_nodes)[1]),
                [],
                [],
            )
            while shared_nodes:
                small_nodes += [
                    shared for shared in shared_nodes if len(shared.drawn) <= LARGE_ROWS
                ]
                if shared_nodes := [
                    shared for shared in shared_nodes if len(shared.drawn) > LARGE_ROWS
                ]:
                    level, shared_nodes = self._fork(block, trees, shared_nodes)
                    parts.append(level)
            for batch in batch_by_size(
                small_nodes, SharedNode.work, _VALUE_BATCH_SIZE // self.slots.max()
            ):
                parts.append(self._grow(block, trees, batch))
            reindexed = [
                part._replace(
                    tree=np.searchsorted(subtree_idx, part.tree).astype(np.int32)
                )
                for part in parts
            ]
            yield Subtrees(open_nodes.take(subtree_idx), Trees.grafted(reindexed))

    def _fork(
        self, block: Block, trees: np.ndarray, shared_nodes: list[SharedNode]
    ) -> tuple[Trees, list[SharedNode]]:
        """Split large ``shared_nodes``. Return the level, with ``tree`` set to the subtree index, and the children."""
        shared_idx, subtree_idx, node_ids, paths = _expand_shared_nodes(shared_nodes)
        tree = trees[subtree_idx]
        builder = TreeBuilder(node_ids)
        candidates = self.candidates(tree, paths)
        features = candidates.T[np.diff(shared_idx, prepend=-1) > 0].tolist()
        bins, counts = zip(
            *(
                self.count(block, shared.drawn, subset)
                for shared, subset in zip(shared_nodes, features)
            )
        )
        counts = np.stack(counts, axis=1).take(shared_idx, axis=1)
        group_node, class_no = np.divmod(
            np.arange(len(subtree_idx) * self.classes), self.classes
        )
        votes = class_proportions(
            group_node,
            class_no,
            counts[0].reshape(-1, BINS).sum(axis=1),
            len(subtree_idx),
        )
        can_split = (votes[0] > 1) & self.may_split(
            tree, node_ids, counts[0].sum(axis=1)
        )
        cells = np.flatnonzero(counts > 0)
        splits = (
            self.best_splits(tree, candidates, group_node, cells, counts.take(cells))
            * can_split
        )
        is_split = builder.add_level(*splits, *votes)

        (level,), nodes_by_split, children = builder.levels, defaultdict(list), []
        split_keys = zip(
            *(
                column[is_split].tolist()
                for column in (shared_idx, level.feature, level.last_left)
            )
        )
        for node, split_key in zip(np.flatnonzero(is_split).tolist(), split_keys):
            nodes_by_split[split_key].append(node)
        child_paths = child_path_hashes(paths).reshape(-1, 2).tolist()
        for (parent, feature, split_bin), nodes in nodes_by_split.items():
            goes_right = bins[parent][features[parent].index(feature)] > split_bin
            (_, node_id, _, samples), members = (
                shared_nodes[parent],
                subtree_idx[nodes].tolist(),
            )
            for side, mask in enumerate((~goes_right, goes_right)):
                children.append(
                    SharedNode(
                        members,
                        2 * node_id + side,
                        child_paths[nodes[0]][side],
                        samples.compress(mask),
                    )
                )
        return level._replace(tree=subtree_idx), children

    def _grow(
        self, block: Block, trees: np.ndarray, shared_nodes: list[SharedNode]
    ) -> Trees:
        """Build small ``shared_nodes`` and all their descendants, with ``tree`` set to the subtree index.

        Each row's (node, class) group is tracked across levels, and the row is dropped once its node cannot be split.
        """
        shared_idx, subtree_idx, node_ids, paths = _expand_shared_nodes(shared_nodes)
        builder = TreeBuilder(node_ids)
        trees = trees[subtree_idx]
        flat_bins = block.bins.reshape(-1)
        samples = [shared_nodes[idx].drawn for idx in shared_idx]
        row_offset, cell_offset, weight = _unpack_samples(np.concatenate(samples))
        group_node, class_no = np.divmod(
            np.arange(len(subtree_idx) * self.classes), self.classes
        )
        group = (
            np.repeat(
                np.arange(len(subtree_idx)) * self.classes, list(map(len, samples))
            )
            + cell_offset // BINS
        )
        while num_nodes := len(paths):
            tree = trees[builder.frontier]
            group_counts = np.bincount(group, weight, len(group_node)) * (
                group_node < num_nodes
            )
            votes = class_proportions(group_node, class_no, group_counts, num_nodes)
            splits = np.zeros((3, num_nodes))
            can_split = (votes[0] > 1) & self.may_split(
                tree, builder.numbers, np.bincount(group_node, group_counts)[:num_nodes]
            )
            if not can_split.any():
                builder.add_level(*splits, *votes)
                break
            # Assign dropped rows to a sentinel group until there are enough to make compaction worthwhile.
            is_active = can_split.take(group_node, mode="clip") & (group_counts > 0)
            num_groups, group_node, class_no = (
                np.count_nonzero(is_active),
                group_node[is_active],
                class_no[is_active],
            )
            group = gather(
                np.where(is_active, np.cumsum(is_active) - 1, num_groups), group
            )
            if np.count_nonzero(
                active_rows := group < num_groups
            ) < _COMPACTION_THRESHOLD * len(group):
                active_rows = np.flatnonzero(active_rows)
                group, row_offset, weight = (
                    gather(column, active_rows)
                    for column in (group, row_offset, weight)
                )

            candidates, active_group_node = (
                self.candidates(tree[can_split], paths[can_split]),
                (np.cumsum(can_split) - 1)[group_node],
            )
            cell_offset = group * BINS
            slot_cells = (
                cell_offset
                + gather(
                    flat_bins,
                    row_offset + _expand_to_rows(features[active_group_node], group),
                )
                for features in candidates
            )
            counts = np.concatenate(
                [
                    np.bincount(cell, weight, num_groups * BINS)[: num_groups * BINS]
                    for cell in slot_cells
                ]
            )
            cells = np.flatnonzero(counts > 0)
            splits[:, can_split] = self.best_splits(
                tree[can_split],
                candidates,
                active_group_node,
                cells,
                counts.take(cells),
            )
            is_split = builder.add_level(*splits, *votes)

            level = builder.levels[-1]
            values = gather(
                flat_bins,
                row_offset + _expand_to_rows(level.feature[group_node], group),
            )
            group = 2 * group + (
                values > _expand_to_rows(level.last_left[group_node], group)
            )
            # Map the sentinel group and the groups of unsplit nodes to node indices past the end of the next level.
            num_children = 2 * np.count_nonzero(is_split)
            left_child = np.append(
                np.where(is_split, 2 * np.cumsum(is_split) - 2, num_children)[
                    group_node
                ],
                num_children,
            )
            group_node = (left_child[:, None] + np.arange(2)).ravel()
            class_no = np.append(class_no, 0).repeat(2)
            paths = child_path_hashes(paths[is_split])
        subtrees = builder.trees()
        return subtrees._replace(tree=subtree_idx.take(subtrees.tree))
