"""A fitted forest or boosted ensemble, stored as a table of subtrees that no single process loads in full.

For scoring, subtrees are partitioned into shards and rows into batches, both of bounded size. Each task scores one
tile, a (batch, shard) pair, by holding the batch in memory and streaming the shard; Spark then sums the votes per
row. Rows are binned before the shuffle, and large inputs are scored in waves, so that only a few copies of the model
are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models.binning import BINS, to_bins
from tilth.models.trees import SUBTREE_SCHEMA, Subtrees
from tilth.operators.cogroups import ArrowStream, rebatch_by_size, stream_cogroups
from tilth.operators.passes import (
    split_into_chunks,
    to_list_array,
    to_matrix,
    run_concurrently,
)
from tilth.sources.sinks import load_parameters, save_parameters, write_table
from tilth.sources.storage import settle

# Approximate number of nodes a task reads, and of vote totals it holds for its rows.
SHARD_NODES = 2**22
BATCH_VOTES = 2**23
# Approximate number of nodes a task deserializes at a time, and of vote totals it emits at a time.
NODES_AT_ONCE = 2**18
_OUTPUT_BATCH_SIZE = 2**18
# Approximate number of tiles per core in a wave, which always covers at least one batch. Each tile
# writes a copy of its shard to disk.
TILES_PER_CORE = 1
# A model that would leave cores idle is split into smaller shards, down to this size.
_MIN_SHARD_NODES = 2**14
# Shard totals are quantized to integer multiples of this, so results do not depend on Spark's summation order.
_QUANTIZATION_STEP = 2.0**-40


def _sum_votes(bins: np.ndarray, shard: ArrowStream, classes: int) -> np.ndarray:
    """Sum each row's votes per class over the subtrees in ``shard``, in units of ``_QUANTIZATION_STEP``."""
    totals = np.zeros((len(bins), classes))
    columns = np.ascontiguousarray(bins.T)
    for chunk in rebatch_by_size(
        shard,
        NODES_AT_ONCE,
        lambda batch: pc.list_value_length(batch["node"]).to_numpy(),
    ):
        Subtrees.of(pa.table(chunk)).tally(bins, columns, totals)
    for totals_chunk in split_into_chunks(totals.reshape(-1), _OUTPUT_BATCH_SIZE):
        totals_chunk.view(np.int64)[:] = np.rint(totals_chunk / _QUANTIZATION_STEP)
    return totals.view(np.int64)


def _score_shard(
    classes: int, batch: pa.Table, shard: ArrowStream
) -> Iterator[pa.Table]:
    votes = _sum_votes(to_matrix(batch["bins"]), shard, classes)
    step = max(1, _OUTPUT_BATCH_SIZE // classes)
    for start in range(0, len(batch), step):
        yield pa.table(
            {
                "id": batch["id"][start : start + step],
                "votes": to_list_array(votes[start : start + step]),
            }
        )


@dataclass(frozen=True)
class TreeModel:
    """The ``subtrees`` of a forest or boosted ensemble, with the bin ``edges`` of each feature."""

    classes: int
    boosted: bool
    edges: np.ndarray
    subtrees: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        parameters = load_parameters(spark, f"{path}/parameters")
        subtrees = spark.read.schema(SUBTREE_SCHEMA).parquet(f"{path}/subtrees")
        return cls(
            parameters["classes"],
            parameters["boosted"],
            np.array(parameters["edges"]),
            subtrees,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        parameters = {
            "classes": self.classes,
            "boosted": self.boosted,
            "edges": self.edges,
        }
        run_concurrently(
            lambda: save_parameters(spark, f"{path}/parameters", parameters),
            lambda: write_table(self.subtrees, f"{path}/subtrees"),
        )

    def nodes(self) -> DataFrame:
        """Return the split and ``gain`` for each ``tree`` and ``node``. A leaf's ``last_left`` exceeds every bin."""
        return self.subtrees.selectExpr(
            "tree", "inline(arrays_zip(node, feature, last_left, gain))"
        )

    def _votes(self, rows: DataFrame) -> DataFrame:
        """Score the ``vector`` of each ``id`` and return the vote totals over all trees, one column per class."""
        spark = rows.sparkSession
        num_classes = self.classes
        edges = self.edges
        subtrees = self.subtrees.where(
            f"size(node) > 1 OR last_left[0] = {BINS}"
        ).selectExpr("*", "node[0] AS top")
        num_rows, (num_nodes,) = run_concurrently(
            rows.count, subtrees.selectExpr("coalesce(sum(size(node)), 0)").first
        )
        num_batches = max(1, math.ceil(num_rows * num_classes / BATCH_VOTES))
        num_cores = spark.sparkContext.defaultParallelism
        num_shards = max(
            1,
            math.ceil(num_nodes / SHARD_NODES),
            min(num_cores // num_batches, num_nodes // _MIN_SHARD_NODES),
        )
        wave_size = max(1, TILES_PER_CORE * num_cores // num_shards)
        if wave_size < num_batches:
            # Use smaller shards to fill the cores a wave would leave idle, without another copy of the model.
            num_shards = (
                math.ceil(wave_size * num_shards / num_cores) * num_cores // wave_size
            )

        @F.arrow_udf("array<byte>")
        def bin_vectors(vectors: pa.Array) -> pa.Array:
            return to_list_array(to_bins(to_matrix(vectors), edges))

        def assign_tiles(df: DataFrame, batch: str, shard: str) -> DataFrame:
            assigned = df.selectExpr("*", f"{batch} AS batch", f"{shard} AS shard")
            return assigned.selectExpr(
                *df.columns, f"int(batch * {num_shards} + shard) AS tile"
            )

        def score_wave(first: int) -> DataFrame:
            batch = f"pmod(xxhash64(id), {num_batches})"
            last = min(first + wave_size, num_batches) - 1
            binned = rows.where(f"{batch} BETWEEN {first} AND {last}").select(
                "id", bin_vectors("vector").alias("bins")
            )
            row_tiles = assign_tiles(
                binned, batch, f"explode(sequence(0, {num_shards - 1}))"
            )
            tree_tiles = assign_tiles(
                subtrees,
                f"explode(sequence({first}, {last}))",
                f"pmod(tree + hash(top), {num_shards})",
            )
            totals = (
                F.expr(f"sum(votes[{i}]) * {_QUANTIZATION_STEP}D AS class_{i}")
                for i in range(num_classes)
            )
            schema = (
                f"{rows.select('id').schema.toNullable().toDDL()}, votes array<long>"
            )
            num_tasks = min(num_batches, wave_size) * num_shards
            score_fn = partial(_score_shard, num_classes)
            votes = stream_cogroups(
                row_tiles,
                tree_tiles,
                ["tile"],
                num_tasks,
                F.col("tile"),
                score_fn,
                schema,
                ["tree", "top"],
            )
            return votes.groupBy("id").agg(*totals)

        # Large shards arrive in small batches only when the step is materialized with ``settle``.
        if num_batches <= wave_size and num_nodes <= num_shards * NODES_AT_ONCE:
            return score_wave(0)
        return reduce(
            DataFrame.union,
            [settle(score_wave(first)) for first in range(0, num_batches, wave_size)],
        )

    def probabilities(self, rows: DataFrame, key: str) -> DataFrame:
        votes = self._votes(rows.select(F.col(key).alias("id"), "vector"))
        class_cols = votes.columns[1:]
        if self.boosted:
            sigmoid_sql = f"1 / (1 + {max(self.classes - 1, 1)} * exp(-least(greatest({{0}}, -50), 50))) AS {{0}}"
            votes = votes.selectExpr("id", *map(sigmoid_sql.format, class_cols))
        normalize_sql = f"array({', '.join(f'{name} / total' for name in class_cols)}) AS probabilities"
        with_total = votes.selectExpr(
            "*", f"reduce(array({', '.join(class_cols)}), 0D, (a, b) -> a + b) AS total"
        )
        return rows.drop("vector").join(
            with_total.select(F.col("id").alias(key), F.expr(normalize_sql)), key
        )

    def split_gains(self) -> np.ndarray:
        """Return the total split gain per feature; for a forest, this is the decrease in impurity."""
        gains = dict(self.nodes().groupBy("feature").agg(F.sum("gain")).collect())
        return np.array([gains.get(feature, 0.0) for feature in range(len(self.edges))])
