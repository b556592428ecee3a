"""Helpers for algorithms that make several passes over a table of ``vector`` rows."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Tree aggregation fan-in: the maximum number of partial sums that a task or the driver receives.
FAN_IN = 64
# Above this many rows per core, the input file splits already provide enough parallelism.
REPARTITION_ROW_LIMIT = 1_000_000
# Importing NumPy, Arrow or pandas creates more objects than this; a task's own functions create far fewer.
_GC_FREEZE_THRESHOLD = 20_000


def raise_malloc_thresholds() -> None:
    """Raise glibc's malloc thresholds. Call at the start of allocation-heavy tasks; it can halve their runtime.

    Until a larger block has been freed, glibc returns freed memory to the OS, causing repeated page faults.
    """
    np.empty(30 * 2**20, np.uint8)


def freeze_gc() -> None:
    """Exclude loaded libraries from garbage collection. Call at task start in jobs with many short tasks.

    A worker runs garbage collection after every task and would otherwise spend about 30 ms scanning them each time.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix; null entries become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices with one matrix product."""
    left_augmented = np.column_stack(
        [left, np.einsum("ij,ij->i", left, left), np.ones(len(left))]
    )
    right_augmented = np.vstack(
        [-2 * right.T, np.ones(len(right)), np.einsum("ij,ij->i", right, right)]
    )
    sq_dists = left_augmented @ right_augmented
    return np.abs(sq_dists, out=sq_dists)


def sum_by_group(group: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """Sum ``rows`` by their ``group`` index, which must be in ``range(groups)``."""
    flat_indices = group.astype(np.int64)[:, None] * rows.shape[1] + np.arange(
        rows.shape[1]
    )
    return np.bincount(
        flat_indices.ravel(), rows.ravel(), groups * rows.shape[1]
    ).reshape(groups, -1)


def split_into_chunks(rows: np.ndarray, size: int) -> list[np.ndarray]:
    """Split an array into chunks of at most ``size`` rows to keep intermediate results small."""
    return np.array_split(rows, max(1, math.ceil(len(rows) / size)))


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive ``items``, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        if (batch_size := batch_size + size(item)) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def repartition_if_small(
    rows: DataFrame, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition a small DataFrame across the cores before CPU-heavy work; skip the shuffle for a large one."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if row_count > num_cores * REPARTITION_ROW_LIMIT:
        return rows
    return rows.repartition(
        max(1, min(num_cores, math.ceil(row_count / rows_per_task)))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _partial_sums(
    rows: DataFrame, stat_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_malloc_thresholds()
        total = sum(stat_fn(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"total": [total.astype(np.float64).tobytes()]})

    return rows.mapInArrow(sum_partition, "total binary")


def _merge_partial_sums(partials: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total) for total in partials["total"].to_pylist())


def sum_over_batches(
    rows: DataFrame, stat_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-size statistic over the Arrow batches of a non-empty DataFrame and return a flat array."""
    partials = _partial_sums(rows, stat_fn)
    num_partitions = rows.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        partials = _partial_sums(
            partials.repartition(num_partitions), _merge_partial_sums
        )
    return _merge_partial_sums(partials.toArrow())


def merge_over_blocks(
    blocks: RDD, stat_fn: Callable[[Any], Any], merge_fn: Callable[[Any, Any], Any]
) -> Any:
    """Compute a fixed-size statistic for each element of a non-empty RDD and tree-reduce the results."""

    def map_partition(partition: Iterator[Any]) -> Iterator[Any]:
        raise_malloc_thresholds()
        freeze_gc()
        return map(stat_fn, partition)

    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    return blocks.mapPartitions(map_partition).treeReduce(merge_fn, depth)


def run_concurrently(
    *actions: Callable[[], Any], max_workers: int | None = None
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently, up to ``max_workers`` if set, and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
