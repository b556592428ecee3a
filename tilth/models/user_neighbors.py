"""User-based collaborative filtering using the cosine similarity of rating vectors.

A self-join of the ratings on crop would produce every pair of raters of a popular crop. Instead, each user is
represented as a unit vector over the crop catalogue, and the most similar users are found by nearest-neighbour
search on an inverted index.

To aggregate over all neighbours, both sides are deduplicated by profile key (the ``taste`` column) and partitioned
into tiles of bounded size. Each tile is streamed through cone trees into one array of sums per query profile, so
pairs are never materialized as rows and no popular crop or user creates a hot key. About half of all users are
neighbours of each other, and the cone trees prune only some comparisons: the cost is still nearly quadratic in the
number of distinct profiles, unless ratings are estimated from a sample of raters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.draws import hash_uniform
from tilth.models.encoding import encode_category, string_array_literal
from tilth.operators.bounded import collect_bounded, collect_crop_names
from tilth.operators.cells import assign_cells, partition_space, stream_in_cells
from tilth.operators.cogroups import ArrowStream, rebatch_by_size
from tilth.operators.cone_tree import ConeNode
from tilth.operators.feedback import (
    HIGHEST_RATING,
    LOWEST_RATING,
    latest_ratings,
    filter_valid_ratings,
)
from tilth.operators.neighbors import SearchParams, nearest_neighbors
from tilth.operators.passes import to_list_array, to_matrix, run_concurrently
from tilth.operators.skew import salted_join
from tilth.sources.manifest import new_version, get_version_dir
from tilth.sources.sinks import load_parameters, save_parameters, write_csv, write_table
from tilth.sources.storage import checkpoint

# Minimum similarity for two users to be neighbours. Similarities are rounded so that ties are exact.
MIN_SIMILARITY = 0.1
DECIMALS = 9
# Per-tile limits on the number of candidate profiles and on the total number of values in their vectors.
BLOCK_ROWS = 262_144
BLOCK_VALUES = 2**23
# Vector values a task loads from its tile at a time; the derived statistics and cone trees are several times larger.
VALUE_BATCH_SIZE = 2**19
# Number of query profiles per cone tree traversal.
_QUERY_BATCH_SIZE = 8_192
# Sample this multiple of the neighbours an estimate needs, since not every sampled rater is a neighbour.
_PANEL_FACTOR = 5

_MEAN_RATING_SQL = (
    f"least(greatest(rating_sum / weight, {LOWEST_RATING}), {HIGHEST_RATING}) AS rating"
)
# Profiles are streamed in order of their top-rated crop, which keeps each chunk's cones narrow.
_FAVOURITE_SQL = "array_position(vector, array_max(vector)) AS favourite"

# Returns two matrices with one row per profile: statistics for the similarity-weighted and for the unweighted sums.
StatsFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def _neighbor_sums(
    asking: pa.Table, answering: ArrowStream, figures: StatsFn
) -> np.ndarray:
    """Return each query profile's weighted, then unweighted, sums of the neighbour statistics from ``figures``."""
    sums = None
    chunk_rows = max(1, VALUE_BATCH_SIZE // len(asking["vector"][0]))
    for chunk in rebatch_by_size(
        answering, chunk_rows, lambda batch: np.ones(len(batch), np.int64)
    ):
        cone_tree = ConeNode.of(to_matrix(chunk["vector"]), *figures(chunk))
        if sums is None:
            sums = np.zeros(
                (len(asking), cone_tree.moments.shape[1] + len(cone_tree.totals))
            )
        for start in range(0, len(asking), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            sums[batch_slice] += cone_tree.sums(
                to_matrix(asking["vector"][batch_slice]), MIN_SIMILARITY, DECIMALS
            )[0]
        del cone_tree
    return sums


def _sum_neighbors_in_tile(
    figures: StatsFn, asking: pa.Table, answering: ArrowStream
) -> Iterator[pa.Table]:
    sums = _neighbor_sums(asking, answering, figures)
    for start in range(0, len(asking), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        yield pa.table(
            {
                "taste": asking["taste"][batch_slice],
                "sums": to_list_array(sums[batch_slice]),
            }
        )


def _user_counts(tastes: pa.RecordBatch) -> np.ndarray:
    return tastes["users"].to_numpy().astype(float)[:, None]


def _similarity_stats(tastes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the statistics that sum to the total neighbour similarity and the neighbour count."""
    return _user_counts(tastes), _user_counts(tastes)


def _all_crop_rating_stats(tastes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the statistics that sum to all crops' weighted ratings, then their weights, then their rater counts."""
    counts = to_matrix(tastes["rated"]) * _user_counts(tastes)
    return (
        np.hstack(
            [to_matrix(tastes["vector"]) * tastes["length"].to_numpy()[:, None], counts]
        ),
        counts,
    )


def _single_crop_rating_stats(raters: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the statistics that sum to one crop's weighted ratings, weight and rater count."""
    return np.column_stack(
        [raters["rating_sum"].to_numpy(), _user_counts(raters)]
    ), _user_counts(raters)


def _predict_block(questions: pa.Table, raters: ArrowStream) -> Iterator[pa.Table]:
    rating_sum, weight, counts = _neighbor_sums(
        questions, raters, _single_crop_rating_stats
    ).T
    stats = {
        "rating_sum": rating_sum,
        "weight": weight,
        "raters": counts.astype(np.int64),
    }
    yield pa.table({"question": questions["question"], **stats}).filter(counts > 0)


def _with_profile_key(profiles: DataFrame) -> DataFrame:
    """Add the ``rated`` crop mask and the profile key ``taste``, a hash of the vector and that mask."""
    with_mask = profiles.withColumn(
        "rated", F.expr("transform(ratings, it -> it IS NOT NULL)")
    )
    return with_mask.withColumn("taste", F.expr("md5(string(struct(vector, rated)))"))


@dataclass(frozen=True)
class NeighborModel:
    """One profile per user: ``ratings`` in ``crops`` order (null if unrated), their ``length`` and unit ``vector``."""

    crops: list[str]
    profiles: DataFrame

    @classmethod
    def fit(cls, rating_log: DataFrame) -> NeighborModel:
        """Build the profiles from each user's latest rating of each crop."""
        crops = collect_crop_names(filter_valid_ratings(rating_log), "crop")
        profiles = (
            latest_ratings(rating_log)
            .groupBy("user_id")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(crop, rating))) AS by_crop"
                )
            )
            .select(
                "user_id",
                F.transform(
                    string_array_literal(crops), lambda crop: F.col("by_crop")[crop]
                ).alias("ratings"),
            )
            .selectExpr(
                "*",
                "sqrt(reduce(array_compact(ratings), 0D, (total, it) -> total + it * it)) AS length",
            )
            .selectExpr(
                "*",
                "transform(ratings, it -> coalesce(try_divide(it, length), 0D)) AS vector",
            )
        )
        return cls(crops, checkpoint(profiles))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborModel:
        folder = get_version_dir(spark, path)
        return cls(
            load_parameters(spark, f"{folder}/parameters")["crops"],
            spark.read.parquet(f"{folder}/profiles"),
        )

    def save(
        self, spark: SparkSession, path: str, metadata: DataFrame | None = None
    ) -> None:
        """Save the model, with optional ``metadata`` as CSV. The prior version stays active until all writes finish."""
        with new_version(spark, path) as folder:
            run_concurrently(
                lambda: save_parameters(
                    spark, f"{folder}/parameters", {"crops": self.crops}
                ),
                lambda: write_table(self.profiles, f"{folder}/profiles"),
                lambda: metadata is None or write_csv(metadata, f"{folder}/metadata"),
            )

    def _of(self, users: DataFrame | None) -> DataFrame:
        return (
            self.profiles
            if users is None
            else self.profiles.join(users, "user_id", "left_semi")
        )

    @property
    def _tile_rows(self) -> int:
        return min(BLOCK_ROWS, BLOCK_VALUES // max(1, len(self.crops)))

    def _over_neighbors(
        self, profiles: DataFrame, figures: StatsFn, *input_cols: str
    ) -> DataFrame:
        """Add the ``sums`` array of neighbour statistics to ``profiles``, computed once per profile key.

        Besides its vector and count of ``users``, a candidate carries only the ``input_cols`` that ``figures`` needs.
        """
        num_users = self.profiles.count()
        aggs = F.count("*").alias("users"), F.sum("length").alias("length")
        deduped = _with_profile_key(self.profiles).groupBy("vector", "rated").agg(*aggs)
        deduped = checkpoint(deduped) if num_users > self._tile_rows else deduped
        # Tiles of similar profiles have narrower cones than random tiles.
        tiles = partition_space(deduped, num_users, self._tile_rows)
        candidates = assign_cells(deduped, tiles).selectExpr(
            "cell", "vector", "users", *input_cols, _FAVOURITE_SQL
        )
        keyed_profiles = _with_profile_key(profiles)
        num_tiles = tiles.cells
        queries = keyed_profiles.select("taste", "vector").distinct()
        queries = queries.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1)))
        )
        sum_fn = partial(_sum_neighbors_in_tile, figures)
        schema = "taste string, sums array<double>"
        sums = stream_in_cells(
            queries, candidates, num_tiles, "taste", sum_fn, schema, ["favourite"]
        )
        if num_tiles > 1:
            sum_sql = "reduce(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y)) AS sums"
            sums = (
                sums.groupBy("taste")
                .agg(F.collect_list("sums").alias("parts"))
                .selectExpr("taste", sum_sql)
            )
        return salted_join(
            keyed_profiles,
            sums,
            "taste",
            salt="user_id",
            how="inner",
            at_most=num_users,
        )

    def connections(self) -> DataFrame:
        """Return each user's rating count, mean rating, neighbour count and total neighbour similarity."""
        sums = self._over_neighbors(self.profiles, _similarity_stats).withColumn(
            "own", F.array_compact("ratings")
        )
        # Subtract the self-match: any user with neighbours was also counted as their own, with similarity 1.
        return sums.selectExpr(
            "user_id",
            "bigint(size(own)) AS crops_rated",
            "reduce(own, 0D, (total, it) -> total + it) / size(own) AS mean_rating",
            "bigint(greatest(sums[1] - 1, 0)) AS neighbors",
            "greatest(sums[0] - 1, 0) AS similarity_sum",
        )

    def own_ratings(self, users: DataFrame | None = None) -> DataFrame:
        """Return the latest ``rating`` of each ``crop`` by ``users`` (default: all users)."""
        entries = self._of(users).selectExpr(
            "user_id", "posexplode(ratings) AS (crop_no, rating)"
        )
        crop = F.get(string_array_literal(self.crops), "crop_no").alias("crop")
        return entries.where("rating IS NOT NULL").select("user_id", crop, "rating")

    def estimates(self, users: DataFrame | None = None) -> DataFrame:
        """Return the weighted ``rating`` and count of ``raters`` for crops rated by neighbours but not by the user."""
        sums = self._over_neighbors(
            self._of(users), _all_crop_rating_stats, "rated", "length"
        )
        width = len(self.crops)
        stat_names = ("rating_sum", "weight", "raters")
        stat_cols = (
            F.slice("sums", i * width + 1, width).alias(name)
            for i, name in enumerate(stat_names)
        )
        by_crop = F.inline(
            F.arrays_zip(
                string_array_literal(self.crops).alias("crop"), "rated", *stat_cols
            )
        )
        crop_stats = sums.select("user_id", by_crop).where("NOT rated AND raters > 0")
        return crop_stats.selectExpr(
            "user_id", "crop", _MEAN_RATING_SQL, "bigint(raters) AS raters"
        )

    def predictions(self, users: DataFrame | None = None) -> DataFrame:
        """Return every observed or estimated ``rating`` for ``users``, with its ``basis``: 'own' or 'neighbors'."""
        observed = self.own_ratings(users).withColumn("basis", F.lit("own"))
        return observed.unionByName(
            self.estimates(users).drop("raters").withColumn("basis", F.lit("neighbors"))
        )

    def _ask_raters(
        self, questions: DataFrame, sample_size: float = math.inf
    ) -> DataFrame:
        """Estimate each query's ``rating`` from the neighbours among its crop's raters, or a random sample of them."""
        ratings = self.profiles.selectExpr(
            "user_id", "vector", "posexplode(ratings) AS (crop_no, rating)"
        ).dropna()
        counts_by_crop = dict(
            collect_bounded(ratings.groupBy("crop_no").count(), "crops")
        )
        sizes = [counts_by_crop[crop_no] for crop_no in range(len(self.crops))]
        tile_counts = [
            math.ceil(min(size, sample_size) / self._tile_rows) for size in sizes
        ]
        rater_count, tile_count, first_tile = (
            F.lit(values).cast("array<long>")[F.col("crop_no")]
            for values in (sizes, tile_counts, [0, *accumulate(tile_counts)])
        )
        raters = (
            ratings.where(
                hash_uniform("user_id", "crop_no") * rater_count < sample_size
            )
            .groupBy("crop_no", "vector")
            .agg(F.count("*").alias("users"), F.sum("rating").alias("rating_sum"))
            .withColumn(
                "cell", (first_tile + F.pmod(F.hash("vector"), tile_count)).cast("int")
            )
            .selectExpr("cell", "vector", "users", "rating_sum", _FAVOURITE_SQL)
        )
        cells = F.explode(
            F.sequence(first_tile, first_tile + tile_count - 1).cast("array<int>")
        ).alias("cell")
        queries = questions.select("question", "vector", cells)
        schema = "question string, rating_sum double, weight double, raters bigint"
        num_tiles = max(1, sum(tile_counts))
        partial_sums = stream_in_cells(
            queries,
            raters,
            num_tiles,
            "question",
            _predict_block,
            schema,
            ["favourite"],
        )
        totals = (
            F.sum(name).alias(name) for name in ("rating_sum", "weight", "raters")
        )
        return (
            partial_sums.groupBy("question")
            .agg(*totals)
            .selectExpr("question", _MEAN_RATING_SQL, "raters")
        )

    def ratings_of(self, pairs: DataFrame, error: float = 0.0) -> DataFrame:
        """Return the ``rating`` and ``basis`` for the distinct (user, crop) ``pairs``, omitting those with no rating.

        If ``error`` is set, ratings are estimated from a random sample of each crop's raters, with a worst-case
        standard error of about ``error``. Pairs with too few neighbours in the sample fall back to all raters.
        """
        encoded = pairs.select(
            "user_id", "crop", encode_category("crop", self.crops).alias("crop_no")
        ).where("crop_no >= 0")
        query_key_sql = "if(ratings[crop_no] IS NULL, md5(string(struct(crop_no, vector))), NULL) AS question"
        joined = encoded.join(self.profiles, "user_id")
        requested = checkpoint(
            joined.selectExpr(
                *encoded.columns, "vector", "ratings[crop_no] AS own", query_key_sql
            )
        )
        unrated = requested.where("own IS NULL")
        queries = unrated.select("question", "crop_no", "vector").distinct()
        if error:
            min_raters = math.ceil(((HIGHEST_RATING - LOWEST_RATING) / 2 / error) ** 2)
            approx = checkpoint(
                self._ask_raters(queries, _PANEL_FACTOR * min_raters).where(
                    F.col("raters") >= min_raters
                )
            )
            estimates = approx.unionByName(
                self._ask_raters(queries.join(approx, "question", "left_anti"))
            )
        else:
            estimates = self._ask_raters(queries)
        predicted = salted_join(
            unrated.drop("vector"), estimates, "question", salt="user_id", how="inner"
        )
        observed = requested.where("own IS NOT NULL").selectExpr(
            "user_id", "crop", "own AS rating", "'own' AS basis"
        )
        return observed.union(
            predicted.selectExpr("user_id", "crop", "rating", "'neighbors'")
        )

    def predict(self, pairs: DataFrame, error: float = 0.0) -> DataFrame:
        """Like ``ratings_of``, but keep all ``pairs``; those without a ``predicted_rating`` get the basis 'none'."""
        joined = pairs.join(self.ratings_of(pairs, error), ["user_id", "crop"], "left")
        return joined.selectExpr(
            "user_id",
            "crop",
            "rating AS predicted_rating",
            "coalesce(basis, 'none') AS basis",
        )

    def suggestions(self, count: int, users: DataFrame | None = None) -> DataFrame:
        """Return the top ``count`` unrated crops by predicted rating for each of ``users`` (default: all users)."""
        rank_window = Window.partitionBy("user_id").orderBy(
            F.round("rating", DECIMALS).desc(), "crop"
        )
        ranked = (
            self.estimates(users)
            .withColumn("place", F.row_number().over(rank_window))
            .where(f"place <= {count}")
        )
        return ranked.selectExpr(
            "user_id", "place", "crop", "rating AS predicted_rating", "raters"
        )

    def most_similar(
        self, count: int, reach: float = 1.0, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``count`` most similar other users for each of ``users``, keeping only positive similarities.

        See ``SearchParams`` for ``reach``.
        """
        # Between unit vectors the squared distance is 2 - 2 * cosine.
        params = SearchParams(
            count + 1,
            rank_by=lambda squared_dist: (squared_dist / 2 - 1).round(DECIMALS),
            max_distance=math.sqrt(2 - 10**-DECIMALS),
            reach=reach,
            sparse_units=reach >= 1,
        )
        queries, candidates = (
            df.where("length > 0").select("user_id", "vector")
            for df in (self._of(users), self.profiles)
        )
        matches = nearest_neighbors(
            queries.toDF("query_id", "vector"),
            candidates.toDF("neighbor_id", "vector"),
            params,
        )
        return (
            matches.where("query_id != neighbor_id AND rank_value < 0")
            .select(
                F.col("query_id").alias("user_id"),
                F.row_number()
                .over(Window.partitionBy("query_id").orderBy("place"))
                .alias("place"),
                F.col("neighbor_id").alias("similar_user"),
                (-F.col("rank_value")).alias("similarity"),
            )
            .where(F.col("place") <= count)
        )
