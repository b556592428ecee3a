"""Co-partition training rows with the tree nodes they belong to.

A bucket (``lot`` in column names) is a group of nodes plus the rows inside their bounding boxes. Each training set
starts as one bucket holding its roots. Repartitioning a bucket shuffles its rows by node: a large node gets its own
bucket, with as many partitions as it needs, while small nodes with similar boxes share one, so that a row common to
several of them is shuffled only once.

Every tree needs every row, so repartitioning all nodes at once would write one copy of the table per tree to disk.
The shuffle runs in waves instead, each sized at a few copies of the table or a few buckets per core.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.models import binning
from tilth.models.binning import BLOCK_SCHEMA, BinnedSets, Block, iter_box_masks
from tilth.operators.bounded import create_local_df
from tilth.operators.cogroups import stream_cogroups
from tilth.operators.passes import freeze_gc
from tilth.session import task_count
from tilth.sources.storage import settle

# Maximum rows in a node that fits in one task; also the approximate distinct row count of a shared bucket.
SUBTREE_ROWS = 2**20
# Byte limit for those rows, which lowers the row limit when rows are wide.
SUBTREE_BYTES = 2**25
# Maximum (node, row) pairs in a bucket of overlapping nodes, which amounts to a few seconds of work.
WORK_PER_BUCKET = 2**24
# Bucket metadata on each node: dataset number, bucket name, first task, partition count and approximate row count.
BUCKET_COLUMNS = ("set_no", "lot", "lane", "parts", "lot_rows")
# A wave shuffles about this many copies of all datasets, unless that would leave too few buckets per core.
MAX_COPIES_PER_WAVE = 2
_LOTS_PER_CORE = 4


@dataclass(frozen=True)
class NodeBuckets:
    """Row ``blocks`` and the ``nodes`` trained on them, to be cogrouped across ``tasks`` tasks.

    Nodes have the ``BUCKET_COLUMNS``, a ``tree``, a bounding box from ``low`` to ``high`` and, for repartitioning, a
    count of ``rows``. A node with up to ``subtree_rows`` rows fits in one task. Each wave shuffles about
    ``wave_rows`` rows.
    """

    blocks: DataFrame
    nodes: DataFrame
    tasks: int
    work: int
    subtree_rows: int
    wave_rows: int

    @classmethod
    def of_roots(cls, data: BinnedSets, roots: pa.Table) -> NodeBuckets:
        """Create one bucket per dataset, each with its own copy of ``roots``."""
        spark = data.blocks.sparkSession
        num_pairs = sum(data.rows) * len(roots)
        num_cores = spark.sparkContext.defaultParallelism
        subtree_rows = min(
            SUBTREE_ROWS, SUBTREE_BYTES // (data.width + binning.ROW_BYTES)
        )
        bucket_exprs = (
            "string(set_no) AS lot",
            f"set_no * {data.parts} AS lane",
            f"{data.parts}L AS parts",
        )
        row_counts = create_local_df(
            spark, enumerate(data.rows), "set_no long, lot_rows long"
        )
        nodes = spark.createDataFrame(roots).selectExpr(
            "*", f"explode(sequence(0L, {len(data.rows) - 1})) AS set_no"
        )
        return cls(
            data.blocks.selectExpr("*", *bucket_exprs),
            nodes.join(F.broadcast(row_counts), "set_no").selectExpr(
                "*", *bucket_exprs
            ),
            tasks=max(num_cores, min(num_pairs // WORK_PER_BUCKET, task_count(spark))),
            work=min(
                WORK_PER_BUCKET,
                max(
                    SUBTREE_ROWS // 8, math.ceil(num_pairs / num_cores / _LOTS_PER_CORE)
                ),
            ),
            subtree_rows=subtree_rows,
            wave_rows=max(
                MAX_COPIES_PER_WAVE * sum(data.rows),
                _LOTS_PER_CORE * num_cores * subtree_rows,
            ),
        )

    def where(self, condition: str) -> NodeBuckets:
        """Return the same buckets with their nodes filtered by ``condition``."""
        return replace(self, nodes=self.nodes.where(condition))

    def meet(
        self,
        work: Callable[[Block, pa.Table], pa.Table | Iterable[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Apply ``work`` to each bucket partition and all of that bucket's nodes, adding ``set_no`` to the results.

        ``work`` can yield its result in chunks to avoid holding all of it in memory.
        """

        def process_cogroup(
            nodes: pa.Table, blocks: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.Table]:
            freeze_gc()
            result = work(Block.of_batches(blocks), nodes)
            for chunk in filter(
                len, [result] if isinstance(result, pa.Table) else result
            ):
                yield chunk.append_column(
                    "set_no", pa.repeat(nodes["set_no"][0], len(chunk))
                )

        replicated = self.nodes.withColumn(
            "part", F.expr("explode(sequence(0L, parts - 1))")
        )
        keys = ("lane", "part")
        task_id = F.expr(f"pmod(lane + part, {self.tasks})")
        blocks = self.blocks.select(*keys, *Block._fields)
        return stream_cogroups(
            replicated,
            blocks,
            keys,
            self.tasks,
            task_id,
            process_cogroup,
            f"{schema}, set_no long",
        )

    def waves(self) -> Iterator[NodeBuckets]:
        """Repartition the nodes and the rows in their boxes into new buckets, yielding at least one wave."""
        fits_in_task = f"rows <= {self.subtree_rows}"
        capacity = f"if({fits_in_task} AND lot_rows <= {2 * self.subtree_rows}, {self.work}, {self.subtree_rows})"
        # Keep nodes with the same box and path together, since a task grows what they share only once.
        row_offset = "sum(rows) OVER (PARTITION BY lot ORDER BY low, high, path, tree, node) - rows"
        # However many nodes share a bucket, it never receives more rows than its source bucket has.
        shuffled_rows = f"sum(ceil(rows * least(1, lot_rows / {capacity}))) OVER (ORDER BY lot, lot_no)"
        updates = {
            "lot": F.concat_ws("/", "lot", "lot_no"),
            "lane": F.expr("bigint(dense_rank() OVER (ORDER BY lot, lot_no))"),
            "parts": F.expr(
                f"if({fits_in_task}, 1, ceil(rows / {binning.BLOCK_ROWS}))"
            ),
            "lot_rows": F.col("rows"),
            "source": F.col("lane"),
            "wave": F.expr(f"({shuffled_rows} - 1) DIV {self.wave_rows}"),
        }
        bucketed = settle(
            self.nodes.withColumn(
                "lot_no", F.expr(f"({row_offset}) DIV {capacity}")
            ).withColumns(updates)
        )
        (last_wave,) = bucketed.selectExpr("coalesce(max(wave), 0)").first()
        for wave in range(last_wave + 1):
            nodes = bucketed.where(F.col("wave") == wave)
            box = F.struct(
                "lane", F.struct("lot", "lane", "parts").alias("target"), "low", "high"
            )
            boxes = (
                nodes.groupBy("source").agg(F.collect_set(box)).toDF("lane", "boxes")
            )
            schema = f"set_no long, lot string, lane long, part long, {BLOCK_SCHEMA}"
            # Use a numeric join key: keyed by bucket name, each wave's broadcast would take a full page of every heap.
            blocks = self.blocks.join(F.broadcast(boxes), "lane").mapInArrow(
                _route_rows_to_buckets, schema
            )
            yield replace(self, blocks=blocks, nodes=nodes.drop("source", "wave"))


def _chunk_source_key(piece: pa.RecordBatch) -> tuple[int, int, int]:
    """Return a chunk's dataset, partition and first target, which uniquely identifies its source bucket."""
    return (
        piece["set_no"][0].as_py(),
        piece["part"][0].as_py(),
        piece["boxes"][0][0]["lane"].as_py(),
    )


def _route_rows_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each ``target`` bucket, yield a block's rows that fall in any of its ``boxes``, a few chunks at a time."""
    chunks = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
    for (set_no, partition, _), block_chunks in groupby(chunks, _chunk_source_key):
        first_chunk = next(block_chunks)
        block = Block.of_batches(chain([first_chunk], block_chunks))
        boxes = pa.Table.from_struct_array(first_chunk["boxes"].flatten()).sort_by(
            "lane"
        )
        box_masks = zip(
            boxes["target"].to_pylist(), iter_box_masks(block.columns(), boxes)
        )
        for target, target_masks in groupby(box_masks, itemgetter(0)):
            if len(
                row_indices := np.flatnonzero(
                    reduce(or_, map(itemgetter(1), target_masks))
                )
            ):
                target_keys = {
                    "lot": target["lot"],
                    "lane": target["lane"],
                    "part": partition % target["parts"],
                }
                yield from block.pieces(row_indices, {"set_no": set_no} | target_keys)
