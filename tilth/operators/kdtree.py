"""A k-d tree for partitioning vectors into cells, both across the cluster and within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Given row indices and each bounding box's lower and upper corners, returns whether each row may have a match there.
BoxTest = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_BOX_BATCH_SIZE = 16_384


def ball_intersection_test(points: np.ndarray, squared_radius: np.ndarray) -> BoxTest:
    """Return a predicate that checks whether a bounding box intersects the ball around each point."""

    def intersects(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        centres = points[rows]
        delta = centres - np.clip(centres, low, high)
        return np.einsum("ij,ij->i", delta, delta) <= squared_radius[rows]

    return intersects


def group_rows_by_cell(
    cells: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``rows`` by cell. ``rows`` defaults to the indices of ``cells``."""
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return zip(
        unique_cells.tolist(),
        np.split(order if rows is None else rows[order], starts[1:]),
    )


def _best_cut(values: np.ndarray) -> float:
    """Return the threshold that maximises variance reduction, keeping at least 5% on each side if possible."""
    values = np.sort(values)
    left_sizes = np.flatnonzero(values[:-1] < values[1:]) + 1
    balanced = np.minimum(left_sizes, len(values) - left_sizes) >= len(values) / 20
    left_sizes = left_sizes[balanced] if balanced.any() else left_sizes
    gains = np.cumsum(values - values.mean())[left_sizes - 1] ** 2 / (
        left_sizes * (len(values) - left_sizes)
    )
    below = values[left_sizes[gains.argmax()] - 1]
    above = values[left_sizes[gains.argmax()]]
    return min(below / 2 + above / 2, np.nextafter(above, below))


def _best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and its best threshold, which favours gaps so that few searches cross it."""
    axes = np.flatnonzero(points.min(axis=0) < points.max(axis=0))
    if not len(axes):
        return None
    split_axis = axes[points.var(axis=0)[axes].argmax()]
    return split_axis, _best_cut(points[:, split_axis])


@dataclass(frozen=True)
class KdTree:
    """Array-backed k-d tree. A point goes to child ``left`` if ``point[axis] <= cut``, otherwise to ``left + 1``.

    Leaves have axis -1. Each leaf is a cell, numbered from 0 in node order.
    """

    axis: np.ndarray
    cut: np.ndarray
    left: np.ndarray

    @classmethod
    def single_cell(cls) -> KdTree:
        return cls(np.array([-1]), np.zeros(1), np.array([0]))

    @classmethod
    def grow(cls, points: np.ndarray, cell_size: int) -> KdTree:
        """Build a tree by splitting until each cell has at most ``cell_size`` points or only identical points."""
        nodes, node_rows = [], [np.arange(len(points))]
        for rows in node_rows:
            split = _best_split(points[rows]) if len(rows) > cell_size else None
            nodes.append((*(split or (-1, 0.0)), len(node_rows)))
            if split:
                left_mask = points[rows, split[0]] <= split[1]
                node_rows += [rows[left_mask], rows[~left_mask]]
        return cls(*map(np.array, zip(*nodes)))

    def refined(self, subtrees: Mapping[int, KdTree]) -> KdTree:
        """Return a copy of this tree with the given cells replaced by subtrees."""
        leaves = np.flatnonzero(self.axis < 0)
        parts = [(self.axis.copy(), self.cut.copy(), self.left.copy())]
        num_nodes = len(self.axis)
        for cell, subtree in sorted(subtrees.items()):
            reindexed = (subtree.axis, subtree.cut, subtree.left + num_nodes - 1)
            for target, source in zip(parts[0], reindexed):
                target[leaves[cell]] = source[0]
            parts.append(tuple(source[1:] for source in reindexed))
            num_nodes += len(subtree.axis) - 1
        return KdTree(*map(np.concatenate, zip(*parts)))

    @cached_property
    def _cell_of_node(self) -> np.ndarray:
        return np.cumsum(self.axis < 0, dtype=np.int32) - 1

    @property
    def cells(self) -> int:
        return (len(self.axis) + 1) // 2

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.axis[nodes[rows]] >= 0]):
            current = nodes[rows]
            nodes[rows] = self.left[current] + (
                points[rows, self.axis[current]] > self.cut[current]
            )
        return self._cell_of_node[nodes]

    def reach(
        self, shape: tuple[int, int], box_test: BoxTest
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and cell indices of all pairs that pass ``box_test``, for a query matrix of ``shape``."""
        results = []
        stack = [
            (
                np.arange(shape[0]),
                np.zeros(shape[0], int),
                np.full(shape, -np.inf),
                np.full(shape, np.inf),
            )
        ]
        while stack:
            batch = stack.pop()
            if len(batch[0]) > _BOX_BATCH_SIZE:
                stack += zip(*(np.array_split(part, 2) for part in batch))
                continue
            rows, nodes, low, high = batch
            is_match, is_internal = box_test(rows, low, high), self.axis[nodes] >= 0
            results.append(
                (
                    rows[is_match & ~is_internal],
                    self._cell_of_node[nodes[is_match & ~is_internal]],
                )
            )
            rows, nodes, low, high = (part[is_match & is_internal] for part in batch)
            if len(rows):
                left_high = high.copy()
                right_low = low.copy()
                split_index = (np.arange(len(rows)), self.axis[nodes])
                left_high[split_index] = right_low[split_index] = self.cut[nodes]
                children = (rows, self.left[nodes], low, left_high), (
                    rows,
                    self.left[nodes] + 1,
                    right_low,
                    high,
                )
                stack.append(tuple(map(np.concatenate, zip(*children))))
        return tuple(map(np.concatenate, zip(*results)))
