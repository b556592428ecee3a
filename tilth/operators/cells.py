"""Spatial partitioning: split the space of a ``vector`` column into cells and co-locate rows by cell.

This turns operations on nearby vectors into an equi-join on the cell ID. Splits adapt to the density of the
data, so no cell greatly exceeds the target row count, regardless of skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.functions.draws import hash_uniform
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.cogroups import CogroupFn, stream_cogroups
from tilth.operators.kdtree import BoxTest, KdTree
from tilth.operators.passes import raise_malloc_thresholds, to_matrix
from tilth.session import task_count

# The tree is shipped to every task, so the cell count is capped to limit it to about 100 MB. Beyond the cap,
# cells get larger instead, up to the number of rows that a task can hold.
MAX_CELLS = 2**20
MAX_CELL_ROWS = 2**21
# Points sampled per output cell to choose the splits, and the maximum number of cells produced per task.
SAMPLE_PER_CELL = 128
CELLS_PER_STEP = 1024
# Maximum query rows per task, and the minimum that justifies a separate task.
MAX_VISITORS = 32_768
MIN_QUERIES_PER_SLICE = 512


def _subdivide_cell(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by("draw")
    tree = KdTree.grow(to_matrix(sample["vector"]), SAMPLE_PER_CELL)
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "axis": [tree.axis],
            "cut": [tree.cut],
            "left": [tree.left],
        }
    )


def partition_space(points: DataFrame, row_count: int, rows_per_cell: int) -> KdTree:
    """Build a k-d tree with up to about ``rows_per_cell`` points per cell.

    Identical vectors cannot be split across cells, so deduplicate them first. Each iteration samples every
    existing cell and subdivides it in a separate task; only the splits are collected to the driver.
    """
    tree = KdTree.single_cell()
    cell_size = row_count
    target_size = max(rows_per_cell, row_count / MAX_CELLS)
    if target_size > MAX_CELL_ROWS:
        raise ValueError(
            f"{row_count} different points are more than {MAX_CELLS} cells can hold."
        )
    points = points.select("vector")
    while cell_size > target_size:
        cell_size = max(target_size, cell_size / CELLS_PER_STEP)
        sample = points.withColumn("draw", hash_uniform("vector")).where(
            F.col("draw") < SAMPLE_PER_CELL / cell_size
        )
        subtrees = (
            assign_cells(sample, tree)
            .groupBy("cell")
            .applyInArrow(
                _subdivide_cell,
                "cell int, axis array<bigint>, cut array<double>, left array<bigint>",
            )
        )
        tree = tree.refined(
            {cell: KdTree(*map(np.array, nodes)) for cell, *nodes in subtrees.collect()}
        )
    return tree


def assign_cells(points: DataFrame, tree: KdTree) -> DataFrame:
    """Add the ``cell`` that contains each vector."""
    if tree.cells == 1:
        return points.withColumn("cell", F.lit(0))

    @F.arrow_udf("int")
    def find_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.home(to_matrix(vectors)))

    # Making the result non-nullable stops joins from re-evaluating the UDF in an inferred null check.
    return points.withColumn("cell", F.coalesce(find_cell("vector"), F.lit(0)))


def replicate_to_cells(
    points: DataFrame,
    tree: KdTree,
    make_box_test: Callable[..., BoxTest],
    *inputs: Column,
) -> DataFrame:
    """Replicate each row to every ``cell`` whose bounding box passes ``make_box_test(vectors, *inputs)``."""
    if tree.cells == 1:
        return points.withColumn("cell", F.lit(0))

    @F.arrow_udf("array<int>")
    def find_matching_cells(vectors: pa.Array, *columns: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        row_indices, cell_ids = tree.reach(
            matrix.shape,
            make_box_test(matrix, *(column.to_numpy() for column in columns)),
        )
        offsets = np.concatenate(
            [[0], np.bincount(row_indices, minlength=len(matrix)).cumsum()]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_ids[np.argsort(row_indices, kind="stable")]
        )

    return points.withColumn("cell", F.explode(find_matching_cells("vector", *inputs)))


def _salt_skewed_cells(
    visitors: DataFrame, residents: DataFrame, cells: int, salt: str
) -> tuple[DataFrame, DataFrame, Column]:
    """Return both sides with a ``slice`` column, plus the partition ID expression for each (cell, slice) pair."""
    cores_per_cell = math.ceil(
        visitors.sparkSession.sparkContext.defaultParallelism / cells
    )
    num_slices_sql = f"greatest(ceil(count(*) / {MAX_VISITORS}), least({cores_per_cell}, count(*) DIV {MIN_QUERIES_PER_SLICE}))"
    slice_counts = broadcast_if_small(
        visitors.groupBy("cell").agg(F.expr(f"int({num_slices_sql}) AS slices")),
        3 * MAX_CELLS,
    )

    def with_slice(df: DataFrame, slice_sql: str) -> DataFrame:
        return (
            df.join(slice_counts, "cell")
            .withColumn("slice", F.expr(slice_sql))
            .drop("slices")
        )

    salted = with_slice(visitors, f"int(pmod(xxhash64({salt}), slices))")
    # Assign partition IDs directly: hash partitioning a few large groups would overload some cores and leave others idle.
    return (
        salted,
        with_slice(residents, "explode(sequence(0, slices - 1))"),
        F.expr(f"cell * {cores_per_cell} + slice"),
    )


def stream_in_cells(
    visitors: DataFrame,
    residents: DataFrame,
    cells: int,
    salt: str,
    work: CogroupFn,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``cogroup_by_cell``, but buffer only ``visitors`` and stream ``residents``, sorted by ``order``."""
    *sides, partition_id = _salt_skewed_cells(visitors, residents, cells, salt)
    return stream_cogroups(
        *sides,
        ["cell", "slice"],
        task_count(visitors.sparkSession),
        partition_id,
        work,
        schema,
        order,
    )


def cogroup_by_cell(
    visitors: DataFrame,
    residents: DataFrame,
    cells: int,
    salt: str,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``work(visitors, residents)`` for each cell that has rows on both sides.

    The partitioning bounds a cell's reference rows (``residents``), but not its query rows (``visitors``). Query
    rows are split into slices by a hash of the ``salt`` column, and reference rows are replicated to each slice.
    """
    spark, (salted, replicated, partition_id) = (
        visitors.sparkSession,
        _salt_skewed_cells(visitors, residents, cells, salt),
    )

    def group_by_slice(df: DataFrame) -> GroupedData:
        # Both sides may share lineage, so re-alias the columns to keep them unambiguous in the cogroup.
        keyed_df = df.toDF(*df.columns).withColumn("task", partition_id)
        return keyed_df.repartitionById(task_count(spark), "task").groupBy(
            "task", "cell", "slice"
        )

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({})
        raise_malloc_thresholds()
        return work(
            *(side.drop_columns(["task", "cell", "slice"]) for side in (left, right))
        )

    return (
        group_by_slice(salted)
        .cogroup(group_by_slice(replicated))
        .applyInArrow(process_cogroup, schema)
    )
