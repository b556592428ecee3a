"""Binned training data for the tree learners, stored as blocks of rows distributed across the cluster.

Multiple training sets, such as cross-validation folds, can be stored together and share each scan. Each set has
its own bin edges, computed from the quantiles of its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.models.encoding import TrainingSet
from tilth.operators.kdtree import group_rows_by_cell
from tilth.operators.passes import split_into_chunks, to_matrix
from tilth.session import default_settings
from tilth.sources.storage import settle

BINS = 32
# Block size only controls how the work is distributed. It does not affect the fitted trees.
BLOCK_ROWS = 262_144
LEAST_BLOCK_ROWS = 2_048
BLOCK_SCHEMA = "bins binary, class_no binary, key binary, held_out binary"
# Bytes per row for the class, key and held-out flag, in addition to one byte per feature.
ROW_BYTES = 13
# Blocks are stored and transferred in chunks of this size. The JVM copies each row several times, on and off heap,
# and is slow to release the memory used by large rows.
PIECE_BYTES = 2**18
_CHUNKS_PER_BATCH = 8
# Features per quantile sketch task. Each feature needs a few megabytes of heap per training set.
FEATURES_PER_SKETCH = 8
# Number of wide rows that fit in the CPU cache while they are read one feature at a time.
CACHE_CHUNK_ROWS = 8_192
# Rows and boxes per batch of containment checks. The row count must be a multiple of 8 so bitmasks fill whole bytes.
_STRETCH_ROWS, _BOXES_AT_ONCE = 2**17, 64
# The JVM does not JIT-compile methods above this size, so Spark's generated code for wide vectors would be interpreted.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def to_bins(points: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map values to bin indices. Edge ``b`` is the inclusive upper bound of bin ``b``; the last bin is unbounded."""
    return np.column_stack(list(map(np.searchsorted, edges, points.T))).astype(np.int8)


def iter_box_masks(columns: np.ndarray, boxes: pa.Table) -> Iterator[np.ndarray]:
    """Yield a mask per box of the rows with all bins between ``low`` and ``high``. ``columns`` is feature-major."""
    for low, high in zip(
        to_matrix(boxes["low"]).tolist(), to_matrix(boxes["high"]).tolist()
    ):
        mask = np.ones(columns.shape[1], bool)
        for column, min_bin, max_bin in zip(columns, low, high):
            if min_bin > 0:
                mask &= column >= min_bin
            if max_bin < BINS - 1:
                mask &= column <= max_bin
        yield mask


def iter_box_row_pairs(
    columns: np.ndarray, boxes: pa.Table, batch_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield batches of about ``batch_size`` box-row matches as (box slice, box indices in the slice, row indices)."""
    start, rows_per_box, pair_count = 0, [], 0
    for stop, mask in enumerate(iter_box_masks(columns, boxes), start=1):
        rows_per_box.append(np.flatnonzero(mask))
        pair_count += len(rows_per_box[-1])
        if pair_count >= batch_size or stop == len(boxes):
            box_indices = np.repeat(
                np.arange(len(rows_per_box)), list(map(len, rows_per_box))
            )
            yield slice(start, stop), box_indices, np.concatenate(rows_per_box)
            start, rows_per_box, pair_count = stop, [], 0


class Block(NamedTuple):
    """A block of rows from one training set. All random values for a row are derived by hashing its ``key``.

    Rows flagged as ``held_out`` are included for evaluation only and are not used for training.
    """

    bins: np.ndarray
    class_no: np.ndarray
    key: np.ndarray
    held_out: np.ndarray

    @classmethod
    def _of_bytes(cls, columns: Iterable[bytes | bytearray]) -> Block:
        bins, class_no, key, held_out = map(
            np.frombuffer, columns, (np.int8, np.int32, np.uint64, bool)
        )
        return cls(bins.reshape(len(key), -1), class_no, key, held_out)

    @classmethod
    def of(cls, *chunks: Mapping[str, Any]) -> Block:
        """Deserialise one or more ``chunks`` into a single block."""
        return cls._of_bytes(
            b"".join(chunk[name] for chunk in chunks) for name in cls._fields
        )

    @classmethod
    def of_table(cls, table: pa.Table | pa.RecordBatch) -> Block:
        """Deserialise Arrow rows into a single block, copying their bytes only once."""
        return cls.of_batches([table])

    @classmethod
    def of_batches(cls, batches: Iterable[pa.Table | pa.RecordBatch]) -> Block:
        """Deserialise a stream of Arrow batches into a single block, holding only one batch at a time."""
        columns = {name: bytearray() for name in cls._fields}
        for batch in batches:
            for name, column in columns.items():
                for chunk in batch[name]:
                    column += memoryview(chunk.as_buffer())
        return cls._of_bytes(columns.values())

    def take(self, rows: np.ndarray) -> Block:
        return Block(*(column.take(rows, axis=0) for column in self))

    def columns(self) -> np.ndarray:
        """Return the bins transposed to feature-major order."""
        columns = np.empty(self.bins.shape[::-1], np.int8)
        for start in range(0, len(self.bins), CACHE_CHUNK_ROWS):
            columns[:, start : start + CACHE_CHUNK_ROWS] = self.bins[
                start : start + CACHE_CHUNK_ROWS
            ].T
        return columns

    def rows_in_boxes(self, boxes: pa.Table) -> Iterator[np.ndarray]:
        """Yield the row indices in each box. Bitmasks are built chunk by chunk to avoid a full copy of the bins."""
        offsets = range(0, len(self.key), _STRETCH_ROWS)
        chunks = [
            Block(*(column[start : start + _STRETCH_ROWS] for column in self))
            for start in offsets
        ]
        for start in range(0, len(boxes), _BOXES_AT_ONCE):
            batch = boxes[start : start + _BOXES_AT_ONCE]
            for bitmasks in zip(
                *[
                    list(map(np.packbits, iter_box_masks(chunk.columns(), batch)))
                    for chunk in chunks
                ]
            ):
                yield np.flatnonzero(np.unpackbits(np.concatenate(bitmasks)).view(bool))

    def stored(self) -> dict[str, bytes]:
        return {name: column.tobytes() for name, column in self._asdict().items()}

    def pieces(
        self, rows: np.ndarray, place: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        """Serialise ``rows`` into small batches of chunks, adding the columns in ``place`` to each chunk."""
        rows_per_chunk = max(1, PIECE_BYTES // (self.bins.shape[1] + ROW_BYTES))
        for batch in batched(
            split_into_chunks(rows, rows_per_chunk), _CHUNKS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(
                [place | self.take(chunk).stored() for chunk in batch]
            )


def _compute_bin_edges(rows: DataFrame, num_features: int) -> DataFrame:
    """Compute the row count and bin ``edges`` per ``set_no`` and ``feature``. The edges ignore held-out rows.

    A quantile sketch grows with every task that contributes to it, so each feature's sketches are merged separately.
    """

    def explode_features(start: int) -> DataFrame:
        values_df = rows.select(
            "set_no",
            "held_out",
            F.posexplode(F.slice("vector", start + 1, FEATURES_PER_SKETCH)),
        )
        return values_df.selectExpr(
            "set_no", f"{start} + pos AS feature", "if(held_out, NULL, col) AS value"
        )

    exploded_df = reduce(
        DataFrame.union,
        map(explode_features, range(0, num_features, FEATURES_PER_SKETCH)),
    )
    edges = F.percentile_approx("value", [step / BINS for step in range(1, BINS)])
    return exploded_df.groupBy("set_no", "feature").agg(
        F.count("*").alias("rows"), edges.alias("edges")
    )


@dataclass(frozen=True)
class BinnedSets:
    """A table of binned ``blocks``, with bin ``edges`` per set and feature, and class and row counts per set.

    A block is identified by its ``set_no`` and a ``part`` in ``range(parts)``. Its chunks are stored as consecutive
    rows of one partition.
    """

    blocks: DataFrame
    edges: np.ndarray
    classes: list[int]
    rows: list[int]
    parts: int

    @classmethod
    def of(
        cls,
        sets: Sequence[TrainingSet],
        store: Callable[[DataFrame], DataFrame] = settle,
    ) -> BinnedSets:
        tagged_dfs = (
            training.rows.selectExpr(
                "sample_id",
                "vector",
                "class_no",
                f"{set_no} AS set_no",
                "false AS held_out",
            )
            for set_no, training in enumerate(sets)
        )
        return cls.of_tagged(
            reduce(DataFrame.union, tagged_dfs),
            [training.classes for training in sets],
            store,
        )

    @classmethod
    def of_tagged(
        cls,
        rows: DataFrame,
        classes: list[int],
        store: Callable[[DataFrame], DataFrame] = settle,
    ) -> BinnedSets:
        """Bin encoded rows tagged with a ``set_no``. Rows flagged as ``held_out`` do not affect the bin edges.

        Binning happens map-side, so each feature value is shuffled as one byte. ``store`` materialises the blocks.
        """
        num_features = len(rows.select("vector").first()[0])
        edges = np.zeros((len(classes), num_features, BINS - 1))
        row_counts = [0] * len(classes)
        # Above this many groups, Spark falls back to sorting all values instead of sketching them incrementally.
        agg_conf = {
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
                len(classes) * num_features + 1
            )
        }
        with default_settings(rows.sparkSession, _CODEGEN_LIMIT_CONF | agg_conf):
            edge_rows = _compute_bin_edges(rows, num_features).collect()
        for set_no, feature, row_count, feature_edges in edge_rows:
            row_counts[set_no], edges[set_no, feature] = row_count, feature_edges or 0

        cores = rows.sparkSession.sparkContext.defaultParallelism
        max_rows = max(row_counts)
        parts_for_parallelism = min(
            math.ceil(cores / len(classes)), max_rows // LEAST_BLOCK_ROWS
        )
        num_parts = max(2, math.ceil(max_rows / BLOCK_ROWS), parts_for_parallelism)
        num_tasks = min(
            len(classes) * num_parts, max(cores, sum(row_counts) // BLOCK_ROWS)
        )

        def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                points, block_nos = (
                    to_matrix(batch["vector"]),
                    batch["block_no"].to_numpy(),
                )
                other_columns = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in Block._fields[1:]
                )
                block = Block(np.empty(points.shape, np.int8), *other_columns)
                for set_no, idx in group_rows_by_cell(block_nos // num_parts):
                    block.bins[idx] = to_bins(points[idx], edges[set_no])
                chunks = [
                    {"block_no": number} | block.take(idx).stored()
                    for number, idx in group_rows_by_cell(block_nos)
                ]
                yield pa.RecordBatch.from_pylist(chunks)

        def assemble_block(chunks: pa.Table) -> pa.Table:
            set_no, part = divmod(chunks["block_no"][0].as_py(), num_parts)
            # Sort by class for memory locality: rows in a deep node mostly belong to the same class.
            block = Block.of_table(chunks)
            class_order = np.argsort(block.class_no, kind="stable")
            return pa.Table.from_batches(
                block.pieces(class_order, {"set_no": set_no, "part": part})
            )

        block_no_expr = (
            f"set_no * {num_parts} + pmod(xxhash64(sample_id), {num_parts}) AS block_no"
        )
        keyed_df = rows.selectExpr(
            "vector",
            "class_no",
            "xxhash64(sample_id) AS key",
            "held_out",
            block_no_expr,
        )
        binned_df = keyed_df.mapInArrow(
            bin_batches, f"block_no long, {BLOCK_SCHEMA}"
        ).withColumn("task", F.expr("int(block_no)"))
        grouped = binned_df.repartitionById(num_tasks, "task").groupBy("task")
        blocks_df = grouped.applyInArrow(
            assemble_block, f"set_no long, part long, {BLOCK_SCHEMA}"
        )
        with default_settings(rows.sparkSession, _CODEGEN_LIMIT_CONF):
            return cls(store(blocks_df), edges, classes, row_counts, num_parts)

    @property
    def width(self) -> int:
        return self.edges.shape[1]
