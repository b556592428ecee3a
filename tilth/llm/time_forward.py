"""Subtree totals by time-forward processing (Chiang et al., 1995), for trees of any width and depth.

Spark sorts each shard's nodes in reverse level order, spilling to disk if needed, and a task scans them once. Each
node pops its children's totals from a priority queue and pushes its own for its parent, which is processed later.
The queue spills sorted runs, so task memory stays bounded regardless of how many totals are pending.
"""

from __future__ import annotations

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from operator import itemgetter
from typing import IO, Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUEUE_CAPACITY = 2**16
# Spilled runs are read back one page at a time. Above the open-run limit, the shorter half of the runs is merged.
_ITEMS_PER_PAGE = 512
_MAX_OPEN_RUNS = 64


def _create_spill_file(spill_index: int) -> IO[bytes]:
    """Create an anonymous temporary file in one of Spark's local directories, chosen round-robin."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(
        dir=local_dirs[(os.getpid() + spill_index) % len(local_dirs)] or None
    )


def _read_spill_file(file: IO[bytes], num_pages: int) -> Iterator[tuple]:
    with file:
        file.seek(0)
        for _ in range(num_pages):
            yield from pickle.load(file)


class SpillingPriorityQueue:
    """A priority queue that keeps up to ``capacity`` messages in memory and spills the largest keys as sorted runs.

    Runs are stored next to Spark's spill files, in anonymous files that are private to the task and deleted with it.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.spills = capacity, 0
        self.held: list[tuple] = []
        # One entry per run: (next item, spill number, page count, remaining items).
        self.runs: list[tuple[tuple, int, int, Iterator[tuple]]] = []

    def send(self, key: Any, message: Any) -> None:
        heapq.heappush(self.held, (key, message))
        if len(self.held) > self.capacity:
            self.held.sort()
            self._spill(self.held[self.capacity // 2 :])
            del self.held[self.capacity // 2 :]
        if len(self.runs) > _MAX_OPEN_RUNS:
            runs_by_length = sorted(self.runs, key=itemgetter(2))
            self.runs = sorted(runs_by_length[_MAX_OPEN_RUNS // 2 :])
            self._spill(
                heapq.merge(
                    *(
                        chain([head], rest)
                        for head, _, _, rest in runs_by_length[: _MAX_OPEN_RUNS // 2]
                    )
                )
            )

    def receive(self, key: Any) -> Iterator[Any]:
        """Pop and yield all messages for ``key``. The queue must not contain any smaller key."""
        while self.held and self.held[0][0] == key:
            yield heapq.heappop(self.held)[1]
        while self.runs and self.runs[0][0][0] == key:
            (_, message), *run = heapq.heappop(self.runs)
            if next_item := next(run[-1], None):
                heapq.heappush(self.runs, (next_item, *run))
            yield message

    def _spill(self, items: Iterable[tuple]) -> None:
        file = _create_spill_file(self.spills)
        num_pages = 0
        for num_pages, page in enumerate(batched(items, _ITEMS_PER_PAGE), start=1):
            pickle.dump(page, file)
        self.spills += 1
        reader = _read_spill_file(file, num_pages)
        heapq.heappush(self.runs, (next(reader), self.spills, num_pages, reader))


def _iter_priority_keys(nodes: pa.StructArray) -> Iterator[tuple[int, ...]]:
    depth, *id_fields = (field.fill_null(0).to_numpy() for field in nodes.flatten())
    return zip(*(field.tolist() for field in (-depth, *id_fields)))


def sweep(
    nodes: DataFrame,
    sum_columns: Sequence[str],
    num_partitions: int,
    queue_capacity: int = DEFAULT_QUEUE_CAPACITY,
) -> DataFrame:
    """Replace the long-typed ``sum_columns`` with their sums over the part of each node's subtree within its shard.

    ``node``, ``parent`` and ``shard`` are structs of longs whose first field is ``depth``. A shard is a connected
    part of the tree, identified by its root. ``n_children`` is incremented by the number of children in the shard.
    """

    def sum_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingPriorityQueue(queue_capacity)
        for batch in filter(len, batches):
            input_rows = zip(
                *(
                    batch[name].to_numpy().tolist()
                    for name in ("n_children", *sum_columns)
                )
            )
            output_rows = []
            priority_keys = (
                _iter_priority_keys(batch[name]) for name in ("node", "parent", "shard")
            )
            for node, parent, shard_root, (n_children, *sums) in zip(
                *priority_keys, input_rows
            ):
                for child_sums in queue.receive(node):
                    n_children, sums = n_children + 1, [
                        total + child_sum for total, child_sum in zip(sums, child_sums)
                    ]
                if node != shard_root:
                    queue.send(parent, sums)
                output_rows.append((n_children, *sums))
            updated_columns = dict(
                zip(("n_children", *sum_columns), np.array(output_rows, np.int64).T)
            )
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names} | updated_columns
            )

    sorted_nodes = nodes.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", F.desc("node.depth"), "node"
    )
    return sorted_nodes.mapInArrow(sum_subtrees, nodes.schema.toNullable())
