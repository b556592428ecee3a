"""Array-based decision trees: level-wise growth, traversal and serialization to table rows.

The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``. Trees are stored as subtrees of bounded size,
one per row, each with the bounding box of bins (``low`` to ``high``) that leads to its root. A subtree can therefore
be scored without the rest of its tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilth.models.binning import BINS, iter_box_row_pairs
from tilth.operators.passes import to_list_array

# Approximate number of (tree, row) pairs processed at a time, sized to fit in the CPU cache.
PAIR_BATCH_SIZE = 65_536
MIN_GAIN = 1e-6
# Node IDs of deeper trees would overflow a long.
MAX_DEPTH = 61
# Subtree nodes are stored in level order. A subtree with just one internal node has its children in other rows.
SUBTREE_SCHEMA = """
    tree long, low array<byte>, high array<byte>, node array<long>, feature array<short>, last_left array<byte>,
    gain array<float>, votes array<short>, vote_class array<short>, vote_value array<float>"""
_TRAVERSAL_STEPS_PER_PASS = 4
# Bit offsets in a packed split. From the lowest bit, the fields are the bin threshold, the child and the feature.
_CHILD_BIT, _FEATURE_BIT = 8, 40
_LIMIT_MASK = 2**_CHILD_BIT - 1
_CHILD_MASK = 2 ** (_FEATURE_BIT - _CHILD_BIT) - 1


def center_split_in_gap(left_weights: np.ndarray, best_bin: np.ndarray) -> np.ndarray:
    """Return each node's last left bin, given its ``best_bin`` and the chosen feature's cumulative bin weights.

    Empty bins after ``best_bin`` give the same split; centering the threshold among them leaves a margin on both sides.
    """
    is_equivalent = left_weights == np.take_along_axis(
        left_weights, best_bin[:, None], axis=1
    )
    return np.minimum(
        best_bin + (np.count_nonzero(is_equivalent, axis=1) - 1) // 2, BINS - 1
    )


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be valid; NumPy's wrap mode is faster than bounds checking."""
    return values.take(indices, mode="wrap")


class Splits:
    """Per-node splits: rows with ``feature`` up to bin ``last_left`` go to ``child``, the rest to ``child + 1``.

    A leaf is its own child, and its ``last_left`` exceeds every bin. The three fields are packed into one integer, so
    each traversal step takes one lookup. The threshold is stored as its complement: adding a greater bin carries into
    the child field.
    """

    def __init__(
        self, feature: np.ndarray, last_left: np.ndarray, child: np.ndarray
    ) -> None:
        self.packed = feature.astype(np.int64) << _FEATURE_BIT
        self.packed |= child.astype(np.int64) << _CHILD_BIT
        self.packed |= ~last_left.astype(np.uint8)

    def descend(
        self, bins: np.ndarray, node: np.ndarray, row: np.ndarray, max_steps: int
    ) -> np.ndarray:
        """Return the node that each ``row`` of ``bins`` reaches after up to ``max_steps`` steps from its ``node``."""
        flat_bins = bins.ravel()
        offsets = row * bins.shape[1]
        final_nodes = np.empty(len(node), np.int64)
        active = np.arange(len(node))
        for step in range(1, max_steps + 1):
            split = gather(self.packed, node)
            if step % _TRAVERSAL_STEPS_PER_PASS == 0:
                internal = split & _LIMIT_MASK != _LIMIT_MASK - BINS
                # Dropping rows that reached a leaf costs about one step, so wait until a quarter of active rows have.
                if 4 * np.count_nonzero(internal) <= 3 * len(internal):
                    final_nodes[active], internal = node, np.flatnonzero(internal)
                    if not len(internal):
                        return final_nodes
                    active = gather(active, internal)
                    offsets = gather(offsets, internal)
                    split = gather(split, internal)
            split += gather(flat_bins, (split >> _FEATURE_BIT) + offsets)
            split >>= _CHILD_BIT
            node = np.bitwise_and(split, _CHILD_MASK, out=split)
        final_nodes[active] = node
        return final_nodes


class Trees(NamedTuple):
    """Parallel arrays of each node's ``tree``, ID, split, ``gain`` and number of ``votes``.

    Each vote has a class and a value. The nodes of a tree are in level order.
    """

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    child: np.ndarray
    gain: np.ndarray
    votes: np.ndarray
    vote_class: np.ndarray
    vote_value: np.ndarray

    @classmethod
    def grafted(cls, parts: Sequence[Trees]) -> Trees:
        """Merge ``parts`` into complete trees. Each node must appear exactly once, in any order."""
        nodes = cls(*map(np.concatenate, zip(*parts)))
        order = np.lexsort([nodes.node, nodes.tree])
        vote_order = _range_indices(
            np.cumsum(nodes.votes).take(order), nodes.votes.take(order)
        )
        trees = cls(
            *(field.take(order) for field in nodes[:-2]),
            *(field.take(vote_order) for field in nodes[-2:]),
        )
        return trees._replace(
            child=_child_indices(trees.tree, trees.last_left < BINS).astype(np.int32)
        )

    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(np.maximum.accumulate(self.tree), prepend=-1))

    def splits(self, depth: int = MAX_DEPTH) -> Splits:
        """Return the splits of the trees truncated at ``depth``."""
        node_idx = np.arange(len(self.child))
        is_leaf = (self.child == node_idx) | (self.node >> depth > 0)
        return Splits(
            self.feature,
            np.where(is_leaf, BINS, self.last_left),
            np.where(is_leaf, node_idx, self.child),
        )


def _child_indices(tree: np.ndarray, is_internal: np.ndarray) -> np.ndarray:
    """Compute the ``child`` indices for nodes sorted by tree, then in level order."""
    # Each preceding tree takes one slot for its root, and each preceding internal node two for its children.
    return np.where(
        is_internal, tree + 2 * np.cumsum(is_internal) - 1, np.arange(len(tree))
    )


def _range_indices(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given ``lengths`` and exclusive ``ends``."""
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class Subtrees(NamedTuple):
    """Subtree arrays in ``trees``, each with a row in ``tops``: its parent ``tree`` and ``low``/``high`` bounds."""

    tops: pa.Table
    trees: Trees

    @classmethod
    def whole(cls, tree_ids: np.ndarray, num_features: int, trees: Trees) -> Subtrees:
        """Wrap trees that start at their roots as subtrees whose bounding boxes cover the entire feature space."""
        low = np.zeros((len(tree_ids), num_features), np.int8)
        return cls(
            pa.table(
                {
                    "tree": tree_ids,
                    "low": to_list_array(low),
                    "high": to_list_array(low + (BINS - 1)),
                }
            ),
            trees,
        )

    @classmethod
    def of(cls, table: pa.Table) -> Subtrees:
        sizes = pc.list_value_length(table["node"]).to_numpy()
        names = set(Trees._fields) - {"tree", "child"}
        columns = {name: pc.list_flatten(table[name]).to_numpy() for name in names}
        tree = np.repeat(np.arange(len(sizes)), sizes)
        child = _child_indices(tree, (columns["last_left"] < BINS) & (sizes > 1)[tree])
        return cls(
            table.select(["tree", "low", "high"]),
            Trees(tree=tree, child=child, **columns),
        )

    def stored(self) -> pa.Table:
        """Serialize to one row per subtree, dropping the votes of nodes whose children are in the same row."""
        trees = self.trees
        order = np.argsort(self.trees.tree, kind="stable")
        votes = (trees.votes * (trees.child == np.arange(len(order))))[order]
        sizes = np.bincount(trees.tree)
        vote_idx = _range_indices(np.cumsum(trees.votes)[order], votes)
        lengths = np.bincount(trees.tree[order], votes)
        columns = {name: self.tops[name] for name in ("tree", "low", "high")}
        for name in ("node", "feature", "last_left", "gain"):
            columns[name] = _to_list_array(getattr(trees, name)[order], sizes)
        columns["votes"] = _to_list_array(votes, sizes)
        return pa.table(
            columns
            | {
                name: _to_list_array(getattr(trees, name)[vote_idx], lengths)
                for name in Trees._fields[-2:]
            }
        )

    def ballots(
        self,
        bins: np.ndarray,
        columns: np.ndarray,
        num_classes: int,
        depths: Sequence[int] = (MAX_DEPTH,),
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the votes for the rows of ``bins``, with the trees truncated at each of ``depths``.

        ``columns`` is ``bins`` transposed. Each batch holds the depth and, per vote, its ``tree``, its flat index
        ``row * num_classes + class`` and its value.
        """
        trees = self.trees
        tree_ids = self.tops["tree"].to_numpy()
        roots = trees.roots()
        vote_ends = np.cumsum(trees.votes)
        by_depth = {}
        for depth in sorted(depths):
            level = trees.node >> depth
            by_depth[depth] = trees.splits(depth), trees.votes * (
                (level == 1) | (level == 0) & (trees.last_left == BINS)
            )
        for box_range, box, row in iter_box_row_pairs(
            columns, self.tops, PAIR_BATCH_SIZE
        ):
            node = roots[box_range].take(box)
            tree = tree_ids[box_range].take(box)
            for depth, (splits, leaf_vote_counts) in by_depth.items():
                node = splits.descend(bins, node, row, depth)
                vote_counts = leaf_vote_counts.take(node)
                pair_idx = np.repeat(np.arange(len(node)), vote_counts)
                vote_idx = np.arange(len(pair_idx)) + (
                    vote_ends.take(node) - np.cumsum(vote_counts)
                ).take(pair_idx)
                flat_idx = (row * num_classes).take(pair_idx) + trees.vote_class.take(
                    vote_idx
                )
                yield depth, tree.take(pair_idx), flat_idx, trees.vote_value.take(
                    vote_idx
                ).astype(float)

    def tally(self, bins: np.ndarray, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add each row's votes per class to ``totals`` in place."""
        for _, _, flat_idx, value in self.ballots(bins, columns, totals.shape[1]):
            np.add.at(totals.reshape(-1), flat_idx, value)


class TreeBuilder:
    """Grow several trees together, one level at a time, starting from the nodes in ``root_ids``.

    ``frontier`` holds the tree index of each pending node, and ``numbers`` holds its node ID.
    """

    def __init__(self, root_ids: np.ndarray) -> None:
        self.levels: list[Trees] = []
        self.frontier = np.arange(len(root_ids), dtype=np.int32)
        self.numbers = root_ids
        self.decided = 0

    def add_level(
        self,
        feature: np.ndarray,
        last_left: np.ndarray,
        gain: np.ndarray,
        *votes: np.ndarray,
    ) -> np.ndarray:
        """Split frontier nodes with gain above ``MIN_GAIN`` and return their mask. ``votes`` are as in ``Trees``."""
        is_split = gain > MIN_GAIN
        node_idx = self.decided + np.arange(len(gain))
        self.decided += len(gain)
        child = np.where(is_split, self.decided + 2 * np.cumsum(is_split) - 2, node_idx)
        splits = (
            feature * is_split,
            np.where(is_split, last_left, BINS),
            child,
            gain * is_split,
        )
        dtypes = (
            np.int32,
            np.int64,
            np.int16,
            np.int8,
            np.int32,
            np.float32,
            np.int16,
            np.int16,
            np.float32,
        )
        self.levels.append(
            Trees(
                *map(np.asarray, (self.frontier, self.numbers, *splits, *votes), dtypes)
            )
        )
        self.frontier = np.repeat(self.frontier[is_split], 2)
        self.numbers = (2 * self.numbers[is_split, None] + np.arange(2)).ravel()
        return is_split

    def trees(self) -> Trees:
        """Return the finalized nodes. A node whose children are still in the frontier is treated as its own child."""
        trees = Trees(*map(np.concatenate, zip(*self.levels)))
        return trees._replace(
            child=np.where(
                trees.child < self.decided, trees.child, np.arange(self.decided)
            )
        )
