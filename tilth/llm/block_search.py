"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Documents are sorted by id and split into blocks. Each vector component is treated as a term, and each block stores
the maximum and minimum weight per term. Combined with a query's positive and negative weights, these give an upper
bound on every score in the block. Blocks are scored through their forward index in descending order of upper bound,
stopping once the bound drops below the query's k-th score.

Documents are partitioned into shards and queries into batches, both of bounded size. Each task searches one shard
for one batch, and a window function merges the per-shard results. Nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import FractionalType

from tilth.operators.passes import split_into_chunks
from tilth.session import task_count
from tilth.sources.storage import checkpoint

# Vectors with a weight of at least this magnitude are searched separately, so only their scores need wide integers.
OUTLIER_THRESHOLD = 2**24
# Minimum shard size when a small table is split into smaller shards to use the whole cluster.
MIN_SHARD_ROWS = 512
# Queries searched together, and the maximum blocks scored per query between checks of its k-th score.
QUERY_BATCH_SIZE = 512
BLOCK_BATCH_SIZE = 64

_INT64_INFO = np.iinfo(np.int64)
# ``excess`` is the sign of the overflow when a score is clipped to a long, or 0 if it fits.
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "id", "score", "excess"), pa.int64())
)


def quantize(vector: Column | str, scale: int = 1_024) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null or has a null or non-finite component. The weights remain doubles, which
    represent them exactly at any magnitude.
    """

    def safe_floor(scaled: Column) -> Column:
        return F.when(F.abs(scaled) < 2.0**52, F.floor(scaled)).otherwise(scaled)

    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: safe_floor(x.cast("double") * scale))
    )


class BlockIndex:
    """Blocked forward index for one shard, with per-block min and max weights. ``ids`` must be sorted ascending.

    Weights and queries must share a dtype that represents every score and bound exactly.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_rows: int) -> None:
        starts = np.arange(0, len(ids), block_rows)
        self.ids, self.block_rows = ids, block_rows
        self.forward = np.split(weights, starts[1:])
        self.largest = np.maximum.reduceat(weights, starts)
        self.smallest = np.minimum.reduceat(weights, starts)
        self.blocks_scored = 0
        self.no_score = (
            np.array(-math.inf, object)
            if weights.dtype == object
            else np.array(_INT64_INFO.min)
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return the top ``k`` documents in this shard for each query, excluding self-matches by id."""
        bounds = (
            np.maximum(queries, 0) @ self.largest.T
            + np.minimum(queries, 0) @ self.smallest.T
        )
        order = np.argsort(-bounds, axis=1)
        bounds = bounds.astype(self.no_score.dtype)
        lower_bounds = np.maximum(queries, 0) @ self.smallest.min(axis=0) + np.minimum(
            queries, 0
        ) @ self.largest.max(axis=0)
        top_hits = np.empty((3, 0), np.int64)
        thresholds = lower_bounds.astype(self.no_score.dtype)
        offset = 0
        while offset < len(self.forward):
            blocks = order[:, offset : offset + min(offset + 1, BLOCK_BATCH_SIZE)]
            offset += blocks.shape[1]
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            query_idx, block_pos = np.nonzero(
                np.take_along_axis(bounds, blocks, axis=1) >= thresholds[:, None]
            )
            if not len(query_idx):
                break
            block_idx = blocks[query_idx, block_pos]
            scores = self._score(queries, query_idx, block_idx)
            pair_idx, row_idx = np.nonzero(scores >= thresholds[query_idx, None])
            hits = np.stack(
                [
                    query_idx[pair_idx],
                    self.ids[block_idx[pair_idx] * self.block_rows + row_idx],
                    scores[pair_idx, row_idx],
                ]
            )
            top_hits = _keep_top_k(
                np.hstack(
                    [top_hits, hits[:, hits[1] != query_ids[query_idx[pair_idx]]]]
                ),
                k,
                thresholds,
            )
        hit_query_idx, doc_ids, clipped = top_hits.clip(
            _INT64_INFO.min, _INT64_INFO.max
        ).astype(np.int64)
        return pa.table(
            [
                query_ids[hit_query_idx],
                doc_ids,
                clipped,
                np.sign(top_hits[2] - clipped).astype(np.int64),
            ],
            schema=_HITS_SCHEMA,
        )

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Score each (query, block) pair, using one matrix multiplication per distinct block."""
        scores = np.full((len(block_idx), self.block_rows), self.no_score)
        order = np.argsort(block_idx)
        for pair_idx in np.split(order, np.flatnonzero(np.diff(block_idx[order])) + 1):
            block_weights = self.forward[block_idx[pair_idx[0]]]
            scores[pair_idx, : len(block_weights)] = (
                queries[query_idx[pair_idx]] @ block_weights.T
            )
        self.blocks_scored += len(block_idx)
        return scores


def _keep_top_k(hits: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top ``k`` hits per query, where each column of ``hits`` is (query index, id, score).

    Updates ``thresholds`` in place to the k-th score of each query that has at least ``k`` hits.
    """
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    rank = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    thresholds[hits[0, rank == k - 1].astype(np.int64)] = hits[2, rank == k - 1]
    return hits[:, rank < k]


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), weights.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = weights
    return matrix


def _cast_to_exact_dtype(weights: np.ndarray, max_score: float) -> np.ndarray:
    """Cast weights to the fastest dtype that is exact up to ``max_score``: float64, int64 or Python int."""
    if max_score < 2.0**62:
        return weights.astype(np.float64 if max_score < 2.0**52 else np.int64)
    return np.frompyfunc(int, 1, 1)(weights)


def _search_tile(tile: pa.Table, k: int, block_rows: int) -> pa.Table:
    tile = tile.sort_by("id")
    results = [_HITS_SCHEMA.empty_table()]
    ids = tile["id"].to_numpy()
    weights = _to_padded_matrix(tile["weights"])
    is_query = tile["asks"].to_numpy()
    max_abs = np.abs(weights.astype(float)).max(axis=1, initial=1)
    sides = (
        [
            np.flatnonzero(side & mask)
            for mask in (max_abs < OUTLIER_THRESHOLD, max_abs >= OUTLIER_THRESHOLD)
        ]
        for side in (is_query, ~is_query)
    )
    for query_idx, doc_idx in product(*(filter(len, groups) for groups in sides)):
        max_score = (
            float(max_abs[query_idx].max())
            * float(max_abs[doc_idx].max())
            * weights.shape[1]
        )
        index = BlockIndex(
            ids[doc_idx], _cast_to_exact_dtype(weights[doc_idx], max_score), block_rows
        )
        results += [
            index.search(ids[chunk], _cast_to_exact_dtype(weights[chunk], max_score), k)
            for chunk in split_into_chunks(query_idx, QUERY_BATCH_SIZE)
        ]
    return pa.concat_tables(results)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "double"
        if isinstance(vectors.schema["weights"].dataType.elementType, FractionalType)
        else "long"
    )
    df = vectors.select(
        F.col("id").cast("long"), F.col("weights").cast(f"array<{element_type}>")
    )
    df = df.where("id IS NOT NULL AND forall(weights, it -> it - it = 0)")
    return checkpoint(df.groupBy("id").agg(F.max("weights").alias("weights")))


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 10,
    block_rows: int = 32,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` documents per query by highest inner product: ``query_id``, ``rank``, ``id`` and ``score``.

    Both inputs need an integer ``id`` and an array of integer-valued ``weights``; other columns are ignored. Ties
    are broken by the smaller id, and a query never matches the document with the same id. Shorter vectors are
    zero-padded. Duplicate ids are deduplicated by keeping the greatest vector. Rows with a null id, a null vector,
    or a null or non-finite weight are dropped. Weights of any magnitude are supported; an error is raised only if a
    returned score overflows a long. The result is empty if either input is empty. Each task holds at most about
    ``tile_rows`` documents and ``tile_rows`` queries.
    """
    queries = _clean_vectors(queries)
    documents = _clean_vectors(documents)
    num_docs = documents.count()
    num_tasks = task_count(documents.sparkSession)
    num_batches = max(1, math.ceil(queries.count() / tile_rows))
    num_shards = max(
        1,
        math.ceil(num_docs / tile_rows),
        min(num_tasks // num_batches, num_docs // MIN_SHARD_ROWS),
    )

    tiled_docs = documents.selectExpr(
        "*",
        "false AS asks",
        f"pmod(xxhash64(id div {block_rows}), {num_shards}) AS shard",
        f"explode(sequence(0L, {num_batches - 1})) AS batch",
    )
    tiled_queries = queries.selectExpr(
        "*",
        "true AS asks",
        f"explode(sequence(0L, {num_shards - 1})) AS shard",
        f"pmod(xxhash64(id), {num_batches}) AS batch",
    )
    tiles = (
        tiled_docs.unionByName(tiled_queries)
        .repartition(num_tasks, "shard", "batch")
        .groupBy("shard", "batch")
    )
    hits = tiles.applyInArrow(
        lambda tile: _search_tile(tile, k, block_rows), from_arrow_schema(_HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("excess"), F.desc("score"), "id")
    )
    overflow = F.raise_error(
        F.format_string(
            "The score of query %d and vector %d overflows a long.", "query_id", "id"
        )
    )
    score = (
        F.when(F.col("excess") == 0, F.col("score")).otherwise(overflow).alias("score")
    )
    return (
        hits.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", score)
    )
