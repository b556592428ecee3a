"""Streaming cogroup for large groups: each task buffers one side and streams the other side and the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.operators.passes import raise_malloc_thresholds

# Rows read in a single pass, from either an in-memory table or a stream of batches.
ArrowStream = pa.Table | Iterable[pa.RecordBatch]
CogroupFn = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.Table]]


def rebatch_by_size(
    stream: ArrowStream, limit: int, size_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield batches that end once their row sizes, given by ``size_fn``, reach ``limit``, regardless of input batching."""
    buffer, remaining = [], limit
    for batch in stream.to_batches() if isinstance(stream, pa.Table) else stream:
        cumulative_sizes = np.append(0, np.cumsum(size_fn(batch)))
        start = 0
        while (
            stop := np.searchsorted(
                cumulative_sizes, cumulative_sizes[start] + remaining
            )
        ) <= len(batch):
            buffer.append(batch[start:stop])
            output_batch = pa.concat_batches(buffer)
            buffer = []
            remaining = limit
            start = stop
            yield output_batch
        if start < len(batch):
            buffer.append(batch[start:])
            remaining -= cumulative_sizes[-1] - cumulative_sizes[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _split_on_key_change(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split sorted batches wherever the group or side changes, yielding ``[*key_values, side]`` and that side's rows."""
    for batch in filter(len, batches):
        key_matrix = np.column_stack(
            [batch[name].to_numpy() for name in (*keys, "side")]
        )
        boundaries = np.flatnonzero((key_matrix[1:] != key_matrix[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            rows = batch["streamed" if key_matrix[start, -1] else "held"][start:stop]
            yield key_matrix[start].tolist(), pa.RecordBatch.from_struct_array(rows)


def stream_cogroups(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    partition_id: Column,
    cogroup_fn: CogroupFn,
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``cogroup_fn(buffered rows, batches of streamed rows)`` for each group that has rows on both sides.

    ``cogroup_fn`` yields tables matching ``schema``. The ``keys`` must be non-null integers, and ``partition_id``
    maps them to one of ``num_partitions`` partitions. The streamed rows are sorted by ``sort_cols``.
    """
    output_cols = StructType.fromDDL(schema).names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_malloc_thresholds()
        buffered_key = buffered_table = None
        for (*group_key, is_streamed), runs in groupby(
            _split_on_key_change(batches, keys), itemgetter(0)
        ):
            group_batches = map(itemgetter(1), runs)
            if not is_streamed:
                buffered_key = group_key
                buffered_table = pa.Table.from_batches(group_batches)
            elif group_key == buffered_key:
                for result in filter(len, cogroup_fn(buffered_table, group_batches)):
                    yield from result.select(output_cols).to_batches()

    left, right = (
        df.select(
            *keys,
            F.lit(side).alias("side"),
            F.struct(*df.drop(*keys).columns).alias(name),
        )
        for side, (name, df) in enumerate(
            {"held": buffered_df, "streamed": streamed_df}.items()
        )
    )
    partitioned = left.unionByName(right, allowMissingColumns=True).repartitionById(
        num_partitions, partition_id.cast("int")
    )
    return partitioned.sortWithinPartitions(
        *keys, "side", *(f"streamed.{name}" for name in sort_cols)
    ).mapInArrow(process_partition, schema)
