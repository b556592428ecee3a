"""Candidate generation for exact sparse cosine search, using prefix and norm bounds (Anastasiu and Karypis, 2014).

Components are ordered by ascending frequency. Each unit vector gets one posting per non-zero component, with its
suffix norm (``tail``): the L2 norm from that component onward. The cosine similarity of two vectors is at most the
product of their suffix norms at their first shared term. A query with a high lower bound on similarity therefore
probes only its first few, rare terms, and only the postings with large suffix norms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.operators.bounded import MAX_CROPS, collect_bounded, create_local_df

# Each posting list is split into this many suffix-norm bands, and each band into cells of bounded size.
NUM_BANDS = 32
# Allows for floating-point error and ties at nine decimal places.
_TOLERANCE = 1e-8


def _build_postings(df: DataFrame, term_order: Sequence[int]) -> DataFrame:
    """Emit a row per non-zero ``vector`` component, with ``term`` (index in ``term_order``) and suffix norm ``tail``."""
    ordered = df.withColumn(
        "ordered",
        F.array(*(F.col("vector")[i] for i in term_order)).cast("array<double>"),
    )
    postings = ordered.selectExpr("*", "posexplode(ordered) AS (term, weight)").where(
        "weight != 0"
    )
    suffix_norm = f"sqrt(reduce(slice(ordered, term + 1, {len(term_order)}), 0D, (total, it) -> total + it * it)) AS tail"
    return postings.selectExpr(*df.columns, "term", suffix_norm)


def partition_by_terms(
    queries: DataFrame, points: DataFrame, rows_per_cell: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the queries and points with a ``cell`` column added, and the number of cells.

    A query shares a cell with every point that has positive cosine similarity to it and lies within its ``radius``.
    """
    term_counts = (
        points.selectExpr("posexplode(vector) AS (at, weight)")
        .where("weight != 0")
        .groupBy("at")
        .count()
    )
    term_order = [
        i
        for i, _ in sorted(
            collect_bounded(term_counts, "components"), key=lambda row: row[::-1]
        )
    ]
    postings = _build_postings(points, term_order).withColumn(
        "band", F.expr(f"least(ceil(tail * {NUM_BANDS}), {NUM_BANDS})")
    )
    band_sizes = postings.groupBy("term", "band").count()
    bands = []
    num_cells = 0
    for term, band, row_count in sorted(
        collect_bounded(band_sizes, "lists", MAX_CROPS * NUM_BANDS)
    ):
        bands.append((term, band, num_cells, math.ceil(row_count / rows_per_cell)))
        num_cells += bands[-1][-1]
    bands = F.broadcast(
        create_local_df(
            points.sparkSession, bands, "term int, band long, first int, cells int"
        )
    )

    min_cosine = f"1 - pow(least(radius, 2), 2) / 2 - {_TOLERANCE}"
    probes = (
        _build_postings(queries, term_order)
        .join(bands, "term")
        .where(f"tail * band / {NUM_BANDS} >= {min_cosine}")
    )
    query_cells = probes.selectExpr(
        *queries.columns, "explode(sequence(first, first + cells - 1)) AS cell"
    )
    indexed = postings.join(bands, ["term", "band"])
    return (
        query_cells,
        indexed.selectExpr(
            *points.columns, "first + pmod(hash(vector), cells) AS cell"
        ),
        max(1, num_cells),
    )
