"""Distributed k-nearest-neighbour join.

Each query first searches its home cell, the one that contains it. The distance to the k-th neighbour found there
bounds the search radius, so only other cells within that radius are searched before the results are merged. Queries
and points are compared only within a cell, and a task emits at most ``count`` rows per query and cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tilth.operators.cells import (
    replicate_to_cells,
    assign_cells,
    cogroup_by_cell,
    partition_space,
)
from tilth.operators.inverted_index import partition_by_terms
from tilth.operators.kdtree import (
    BoxTest,
    KdTree,
    group_rows_by_cell,
    ball_intersection_test,
)
from tilth.operators.passes import squared_distances, to_matrix
from tilth.sources.storage import checkpoint

CELL_ROWS = 32_768
_LEAF_ROWS = 256
_QUERY_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SearchParams:
    """Parameters of a nearest-neighbour search.

    ``rank_by`` maps squared distances to the sort key, for example by rounding; ties go to the smaller
    ``neighbor_id``. Points beyond ``max_distance`` are excluded. The search is exact when ``reach`` is 1.
    A smaller value searches other cells only within that fraction of the search radius, which shuffles
    fewer rows and returns neighbours at most ``1 / reach`` times as far away as the true ones.

    Set ``sparse_units`` for sparse unit vectors when only positive cosine similarities matter. The search beyond
    the home cell then uses an inverted index and is exact.
    """

    count: int
    rank_by: Callable[[np.ndarray], np.ndarray] = np.sqrt
    max_distance: float = math.inf
    reach: float = 1.0
    sparse_units: bool = False

    def padded(self, queries: np.ndarray, squared_radius: np.ndarray) -> np.ndarray:
        """Pad a squared radius for floating-point error and ties at nine decimals, up to ``max_distance`` squared."""
        tolerance = 1e-8 * (1 + squared_radius) + 1e-12 * np.einsum(
            "ij,ij->i", queries, queries
        )
        return np.minimum(squared_radius + tolerance, self.max_distance**2)

    def other_cells(self, queries: np.ndarray, radius: np.ndarray) -> BoxTest:
        """Return a predicate for the cells left to search, given the radius found in each query's home cell."""
        return ball_intersection_test(
            queries, self.padded(queries, (self.reach * radius) ** 2)
        )


class _CellIndex:
    """Local k-d tree over one cell's points, used to limit the comparisons per query."""

    def __init__(self, points: np.ndarray, params: SearchParams) -> None:
        self.points, self.search = points, params
        self.tree = KdTree.grow(points, _LEAF_ROWS)
        self.members = dict(group_rows_by_cell(self.tree.home(points)))

    def _scan(
        self, queries: np.ndarray, rows: np.ndarray, leaf: int, sq_bounds: np.ndarray
    ) -> tuple:
        """Return one leaf's candidate pairs for ``rows``, tightening ``sq_bounds`` in place where it has enough."""
        k = self.search.count
        point_indices = self.members[leaf]
        leaf_queries = queries[rows]
        sq_dists = squared_distances(leaf_queries, self.points[point_indices])
        has_k_candidates = (
            np.count_nonzero(sq_dists < sq_bounds[rows, None], axis=1) >= k
        )
        if has_k_candidates.any():
            sq_bounds[rows[has_k_candidates]] = np.partition(
                sq_dists[has_k_candidates], k - 1, axis=1
            )[:, k - 1]
        query_pos, point_pos = np.nonzero(
            sq_dists <= self.search.padded(leaf_queries, sq_bounds[rows])[:, None]
        )
        return rows[query_pos], point_indices[point_pos]

    def nearest(self, queries: np.ndarray, radius: np.ndarray) -> dict[str, np.ndarray]:
        """Return each query's nearest neighbours within its radius, ordered by query and rank."""
        sq_bounds = radius**2
        home_leaves = self.tree.home(queries)
        candidates = [
            self._scan(queries, rows, leaf, sq_bounds)
            for leaf, rows in group_rows_by_cell(home_leaves)
        ]
        rows, leaves = self.tree.reach(
            queries.shape,
            ball_intersection_test(queries, self.search.padded(queries, sq_bounds)),
        )
        is_other_leaf = leaves != home_leaves[rows]
        candidates += [
            self._scan(queries, leaf_rows, leaf, sq_bounds)
            for leaf, leaf_rows in group_rows_by_cell(
                leaves[is_other_leaf], rows[is_other_leaf]
            )
        ]
        query_idx, point_idx = map(np.concatenate, zip(*candidates))
        sq_dists = ((queries[query_idx] - self.points[point_idx]) ** 2).sum(axis=1)
        rank_value = self.search.rank_by(sq_dists)
        order = np.lexsort((point_idx, rank_value, query_idx))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank <= self.search.count]
        return {
            "query": query_idx[top_k],
            "point": point_idx[top_k],
            "place": rank[rank <= self.search.count].astype(np.int32),
            "distance": np.sqrt(sq_dists[top_k]),
            "rank_value": rank_value[top_k],
        }


def _search_cells(
    queries_df: DataFrame, points_df: DataFrame, num_cells: int, params: SearchParams
) -> DataFrame:
    """Find each query's nearest neighbours within its ``radius`` among the points in the same ``cell``."""
    query_schema = queries_df.drop("vector", "radius", "cell").schema
    point_schema = points_df.drop("vector", "cell").schema
    ranking_schema = StructType.fromDDL("place int, distance double, rank_value double")

    def search_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("neighbor_id")
        index = _CellIndex(to_matrix(points["vector"]), params)
        tables = []
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            neighbors = index.nearest(
                to_matrix(batch["vector"]), batch["radius"].to_numpy()
            )
            columns = {
                name: batch[name].take(neighbors["query"])
                for name in query_schema.names
            }
            columns |= {
                name: points[name].take(neighbors["point"])
                for name in point_schema.names
            }
            tables.append(
                pa.table(
                    columns | {name: neighbors[name] for name in ranking_schema.names}
                )
            )
        return pa.concat_tables(tables)

    output_schema = StructType(
        [
            StructField(field.name, field.dataType)
            for field in (*query_schema, *point_schema, *ranking_schema)
        ]
    )
    return cogroup_by_cell(
        queries_df, points_df, num_cells, "query_id", search_cell, output_schema
    )


def _top_n_per_group(rows: DataFrame, window: WindowSpec, count: int) -> DataFrame:
    return rows.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= count
    )


def nearest_neighbors(
    queries: DataFrame, points: DataFrame, params: SearchParams
) -> DataFrame:
    """Join ``queries`` (``query_id``, ``vector``) with their nearest ``points`` (``neighbor_id``, ``vector``).

    The result has both sides' columns except the vectors, plus ``place``, ``distance`` and ``rank_value``.
    """
    # Only the first k duplicates of a vector can be selected; Spark drops the rest before the shuffle.
    # Partitioning by the hash first avoids array comparisons in the sort.
    duplicates_window = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy(
        "neighbor_id"
    )
    points = checkpoint(
        _top_n_per_group(points, duplicates_window, params.count).drop("place")
    )
    tree = partition_space(points, points.count(), CELL_ROWS)
    cell_points_df = assign_cells(points, tree)
    home_queries_df = assign_cells(queries, tree).withColumn("radius", F.lit(math.inf))
    if tree.cells == 1:
        return _search_cells(home_queries_df, cell_points_df, 1, params)

    home_queries_df = checkpoint(home_queries_df)
    home_neighbors_df = checkpoint(
        _search_cells(home_queries_df, cell_points_df, tree.cells, params)
    )
    radii_df = home_neighbors_df.where(F.col("place") == params.count).select(
        "query_id", F.col("distance").alias("radius")
    )
    bounded_queries_df = (
        home_queries_df.drop("radius")
        .join(radii_df, "query_id", "left")
        .fillna(math.inf, "radius")
    )
    if params.sparse_units:
        probes_df, postings_df, num_cells = partition_by_terms(
            checkpoint(bounded_queries_df.drop("cell")), points, CELL_ROWS
        )
        candidates_df = _search_cells(
            probes_df, postings_df, num_cells, params
        ).repartition("query_id")
        candidates_df = candidates_df.dropDuplicates(["query_id", "neighbor_id"])
    else:
        replicated_df = replicate_to_cells(
            bounded_queries_df.withColumnRenamed("cell", "home"),
            tree,
            params.other_cells,
            F.col("radius"),
        )
        probes_df = checkpoint(replicated_df.where("cell != home").drop("home"))
        candidates_df = home_neighbors_df.unionByName(
            _search_cells(probes_df, cell_points_df, tree.cells, params)
        )
    return _top_n_per_group(
        candidates_df,
        Window.partitionBy("query_id").orderBy("rank_value", "neighbor_id"),
        params.count,
    )
