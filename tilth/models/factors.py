"""Matrix factorization by alternating least squares (ALS), for very many users and few crops.

Spark ML's ALS gathers all raters of an item in one task, and with a few dozen crops that is a large share
of the ratings. This implementation sends the small crop factor matrix to every task instead. In each iteration,
tasks solve for their users' factors and accumulate the crops' normal equations; only these sums are collected,
and the ratings are not shuffled again. Models for different folds are trained in the same passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.draws import SEED
from tilth.models.encoding import encode_category, string_array_literal
from tilth.models.splits import FOLD_OF_ROW
from tilth.operators.bounded import collect_crop_names
from tilth.operators.feedback import HIGHEST_RATING, LOWEST_RATING
from tilth.operators.passes import (
    cached,
    repartition_if_small,
    sum_over_batches,
    to_list_array,
    to_matrix,
)
from tilth.operators.skew import add_row_numbers, salted_join
from tilth.sources.manifest import new_version, get_version_dir
from tilth.sources.sinks import load_parameters, save_parameters, write_table
from tilth.sources.storage import checkpoint

# Sentinel fold number: no ratings are held out.
NO_FOLD = 0
_RATING_MIDPOINT = (LOWEST_RATING + HIGHEST_RATING) / 2
_USERS_PER_TASK = 2_048
_USER_BATCH_SIZE = 256


@dataclass(frozen=True)
class FactorizationParams:
    """Hyperparameters of a matrix factorization model.

    The explicit model fits the rating values and is regularised per rating. Its factor vectors end in two bias
    terms, ``[..., bias, 1]`` for users and ``[..., 1, bias]`` for crops. The implicit model (Hu, Koren and
    Volinsky, 2008) fits whether a user rated a crop at all, with confidence increasing in the pair's summed ratings.
    """

    factors: int
    passes: int
    regularization: float
    implicit: bool

    @property
    def width(self) -> int:
        return self.factors if self.implicit else self.factors + 2

    def first_crop_rows(self, num_crops: int) -> np.ndarray:
        """Initialize the crop factors with small random values."""
        crop_factors = np.random.default_rng(SEED).normal(
            0, 0.1, (num_crops, self.width)
        )
        if not self.implicit:
            crop_factors[:, -2:] = 1, 0
        return crop_factors

    def evidence(
        self, histories: pa.ListArray, num_crops: int, holdout_fold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return user-by-crop matrices of weights and weighted targets, excluding ratings in ``holdout_fold``."""
        fold, crop_no, counts, totals = (
            column.to_numpy() for column in histories.flatten().flatten()
        )
        pair_idx = (
            np.repeat(np.arange(len(histories)), histories.value_lengths()) * num_crops
            + crop_no
        )
        counts, totals = (
            np.bincount(
                pair_idx, values * (fold != holdout_fold), len(histories) * num_crops
            ).reshape(-1, num_crops)
            for values in (counts, totals)
        )
        if self.implicit:
            return 1 + np.abs(totals), (1 + totals) * (totals > 0)
        return counts, totals - _RATING_MIDPOINT * counts

    def equations(
        self, weights: np.ndarray, targets: np.ndarray, fixed_factors: np.ndarray
    ) -> np.ndarray:
        """Build the flattened normal equations against ``fixed_factors``, with the total weight as the last column."""
        outer_products = (
            fixed_factors[:, :, None] * fixed_factors[:, None, :]
        ).reshape(len(fixed_factors), -1)
        return np.hstack(
            [
                weights @ outer_products,
                targets @ fixed_factors,
                weights.sum(axis=1, keepdims=True),
            ]
        )

    def solve(self, equations: np.ndarray, for_users: bool) -> np.ndarray:
        """Solve the regularised normal ``equations`` for the user or crop factors."""
        gram, rhs, weight = np.hsplit(equations, [self.width**2, -1])
        gram = gram.reshape(-1, self.width, self.width).copy()
        diagonal = np.arange(self.width)
        gram[:, diagonal, diagonal] += self.regularization * (
            1 if self.implicit else np.maximum(weight, 1)
        )
        if not self.implicit:
            constant_idx = -1 if for_users else -2
            rhs = rhs.copy()
            gram[:, constant_idx], rhs[:, constant_idx] = (
                np.eye(self.width)[constant_idx],
                1,
            )
        return np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]

    def fit_users(
        self, histories: pa.ListArray, crop_factors: np.ndarray, holdout_fold: int
    ) -> np.ndarray:
        """Solve for the user factors with the crop factors held fixed."""
        weights_and_targets = self.evidence(histories, len(crop_factors), holdout_fold)
        return self.solve(
            self.equations(*weights_and_targets, crop_factors), for_users=True
        )

    def score(self, user_factors: np.ndarray, crop_factors: np.ndarray) -> np.ndarray:
        """Predict the preference (implicit) or rating (explicit) for every user-crop pair."""
        scores = user_factors @ crop_factors.T
        return (
            scores
            if self.implicit
            else np.clip(scores + _RATING_MIDPOINT, LOWEST_RATING, HIGHEST_RATING)
        )


EXPLICIT_PARAMS = FactorizationParams(
    factors=15, passes=30, regularization=0.02, implicit=False
)
IMPLICIT_PARAMS = FactorizationParams(
    factors=20, passes=15, regularization=0.1, implicit=True
)


@dataclass(frozen=True)
class RatingHistories:
    """One row per user, with a ``history`` array of rating counts and sums by fold and crop."""

    crops: list[str]
    users: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingHistories:
        """Aggregate ratings by user. Each needs a user and a value; ``fold`` defaults to 1 if the column is absent."""
        crops = collect_crop_names(ratings, "crop")
        fold = F.col("fold") if "fold" in ratings.columns else F.lit(1).alias("fold")
        users = (
            ratings.select(
                "user_id",
                fold,
                encode_category("crop", crops).alias("crop_no"),
                "rating",
            )
            .groupBy("user_id", "fold", "crop_no")
            .agg(F.count("*").alias("times"), F.sum("rating").alias("total"))
            .groupBy("user_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(fold, crop_no, times, total))) AS history"
                )
            )
        )
        return cls(crops, checkpoint(users))


@dataclass(frozen=True)
class FactorModel:
    """A fitted model: a small in-memory crop factor matrix and a DataFrame of ``factors`` by ``user_id``."""

    settings: FactorizationParams
    crops: list[str]
    crop_rows: np.ndarray
    users: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        version_dir = get_version_dir(spark, path)
        saved = load_parameters(spark, f"{version_dir}/parameters")
        users = spark.read.schema("user_id string, factors array<double>").parquet(
            f"{version_dir}/users"
        )
        return cls(
            FactorizationParams(**saved["settings"]),
            saved["crops"],
            np.array(saved["crop_rows"]),
            users,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        parameters = {
            "settings": asdict(self.settings),
            "crops": self.crops,
            "crop_rows": self.crop_rows,
        }
        with new_version(spark, path) as version_dir:
            save_parameters(spark, f"{version_dir}/parameters", parameters)
            write_table(self.users, f"{version_dir}/users")

    def score_all(self) -> DataFrame:
        """Return a ``score`` for every pair of known user and known crop."""
        params = self.settings
        crop_factors = self.crop_rows

        @F.arrow_udf("array<double>")
        def score_crops(factors: pa.Array) -> pa.Array:
            return to_list_array(params.score(to_matrix(factors), crop_factors))

        scored = self.users.select(
            "user_id", F.posexplode(score_crops("factors")).alias("crop_no", "score")
        )
        return scored.select(
            "user_id",
            F.get(string_array_literal(self.crops), "crop_no").alias("crop"),
            "score",
        )


@dataclass(frozen=True)
class FactorFit:
    """Crop factors fitted on ``histories``, keyed by held-out fold."""

    settings: FactorizationParams
    histories: RatingHistories
    crop_rows: dict[int, np.ndarray]

    def model(self) -> FactorModel:
        """Return the model trained on all ratings."""
        params = self.settings
        crop_factors = self.crop_rows[NO_FOLD]

        @F.arrow_udf("array<double>")
        def fit_user_factors(history: pa.Array) -> pa.Array:
            return to_list_array(params.fit_users(history, crop_factors, NO_FOLD))

        users = self.histories.users.select(
            "user_id", fit_user_factors("history").alias("factors")
        )
        return FactorModel(params, self.histories.crops, crop_factors, users)

    def predict_left_out(self, ratings: DataFrame) -> DataFrame:
        """Add an out-of-fold ``predicted_rating`` to each rating, using the model that held out its ``fold``."""
        params = self.settings
        crops = self.histories.crops
        models = sorted(
            (fold, factors)
            for fold, factors in self.crop_rows.items()
            if fold != NO_FOLD
        )

        @F.arrow_udf("array<double>")
        def score_folds(history: pa.Array) -> pa.Array:
            fold_scores = [
                params.score(params.fit_users(history, factors, fold), factors)
                for fold, factors in models
            ]
            return to_list_array(np.hstack(fold_scores))

        scored = self.histories.users.select(
            "user_id", score_folds("history").alias("scores")
        )
        prediction = F.get(
            "scores", (F.col("fold") - 1) * len(crops) + encode_category("crop", crops)
        )
        joined = salted_join(ratings, scored, "user_id", salt="row_no")
        return joined.withColumn("predicted_rating", prediction).drop(
            "scores", "row_no"
        )


def _run_als_iteration(
    users: DataFrame, params: FactorizationParams, models: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Solve for user factors, then crop factors. ``models`` maps each held-out fold to its current crop factors."""

    def build_crop_equations(histories: pa.ListArray, fold: int) -> np.ndarray:
        weights, targets = params.evidence(histories, len(models[fold]), fold)
        user_factors = params.solve(
            params.equations(weights, targets, models[fold]), for_users=True
        )
        return params.equations(weights.T, targets.T, user_factors)

    def sum_batch_equations(batch: pa.RecordBatch) -> np.ndarray:
        chunks = [
            batch["history"].slice(start, _USER_BATCH_SIZE)
            for start in range(0, len(batch), _USER_BATCH_SIZE)
        ]
        return np.stack(
            [
                sum(build_crop_equations(chunk, fold) for chunk in chunks)
                for fold in models
            ]
        )

    equations_by_fold = np.split(
        sum_over_batches(users, sum_batch_equations), len(models)
    )
    return {
        fold: params.solve(equations.reshape(len(crop_factors), -1), for_users=False)
        for (fold, crop_factors), equations in zip(models.items(), equations_by_fold)
    }


def factorize(
    ratings: DataFrame,
    params: FactorizationParams,
    holdout_folds: Sequence[int] = (NO_FOLD,),
) -> FactorFit:
    """Fit one model for each fold in ``holdout_folds``, on the ratings outside that fold."""
    histories = RatingHistories.of(ratings)
    models = {
        fold: params.first_crop_rows(len(histories.crops)) for fold in holdout_folds
    }
    partitioned = repartition_if_small(
        histories.users.select("history"),
        histories.users.count(),
        _USERS_PER_TASK // len(holdout_folds),
    )
    with cached(partitioned) as users:
        for _ in range(params.passes):
            models = _run_als_iteration(users, params, models)
    return FactorFit(params, histories, models)


def assign_folds(ratings: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` in random order and a ``fold`` derived from it."""
    # Ratings have no key to hash, so checkpoint the random values before anything depends on them.
    randomized = checkpoint(ratings.withColumn("draw", F.rand(SEED)))
    return checkpoint(
        add_row_numbers(randomized, [], ["draw"]).selectExpr(
            *ratings.columns, "row_no", f"{FOLD_OF_ROW} AS fold"
        )
    )


def error_metrics(actual_col: str, predicted_col: str) -> list[Column]:
    """Return aggregate expressions for root mean squared error (``rmse``) and mean absolute error (``mae``)."""
    error = F.expr(f"{predicted_col} - {actual_col}")
    return [
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]
