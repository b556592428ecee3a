"""Jobs that learn farmers' preferences from the rating log.

Training requires a minimum number of ratings. Below that threshold, a job reports the shortfall and returns an empty
DataFrame, or raises ``TooFewRatings`` if ``strict`` is set, as it is in the CLI. Jobs given a ``neighbor_model`` path
use the model saved there and do not need the rating log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.models import factors
from tilth.models.serving import enough_ratings, publish_neighbor_model
from tilth.models.splits import FOLDS
from tilth.models.user_neighbors import NeighborModel
from tilth.operators.advice import normalized_rating_sql
from tilth.operators.bounded import materialize, create_local_df, broadcast_if_small
from tilth.operators.feedback import HIGHEST_RATING, LOWEST_RATING, filter_valid_ratings
from tilth.operators.passes import run_concurrently
from tilth.sources.logs import training_log
from tilth.sources.sinks import write_csv
from tilth.sources.storage import checkpoint, resolve_output_dir
from tilth.sources.tables import read_table

logger = logging.getLogger(__name__)


def _read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crop_ratings")


def _load_or_fit_neighbor_model(
    spark: SparkSession, data_dir: str, saved: str | None
) -> NeighborModel:
    return (
        NeighborModel.load(spark, saved)
        if saved
        else NeighborModel.fit(_read_rating_log(spark, data_dir))
    )


def _build_user_filter_df(spark: SparkSession, user_id: str | None) -> DataFrame | None:
    return (
        None
        if user_id is None
        else create_local_df(spark, [(user_id,)], "user_id string")
    )


def _compute_fold_errors(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("fold").agg(
        *factors.error_metrics("rating", "predicted_rating")
    )


def train_neighbor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Train and save the user-based ``neighbor_model``, and return neighbor statistics for each user."""
    if model_path := publish_neighbor_model(
        _read_rating_log(spark, data_dir), resolve_output_dir(spark, out_dir), strict
    ):
        return NeighborModel.load(spark, model_path).connections()
    schema = "user_id string, crops_rated bigint, mean_rating double, neighbors bigint, similarity_sum double"
    return create_local_df(spark, [], schema)


def similar_users(
    spark: SparkSession,
    data_dir: str,
    count: int = 3,
    user_id: str | None = None,
    neighbor_model: str | None = None,
) -> DataFrame:
    """Find the most similar users for each user, or only for ``user_id``, using exact nearest-neighbor search."""
    return _load_or_fit_neighbor_model(spark, data_dir, neighbor_model).most_similar(
        count, users=_build_user_filter_df(spark, user_id)
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, count: int = 3, reach: float = 0.35
) -> DataFrame:
    """Find similar users for each user using approximate nearest-neighbor search."""
    return NeighborModel.fit(_read_rating_log(spark, data_dir)).most_similar(
        count, reach
    )


def _predict_recommended_crop_ratings(
    spark: SparkSession, data_dir: str, saved: str | None, error: float = 0.0
) -> DataFrame:
    interactions = read_table(spark, data_dir, "interactions").where(
        "user_id IS NOT NULL"
    )
    user_crop_pairs = interactions.selectExpr(
        "user_id", "recommended_crop AS crop"
    ).distinct()
    predictions = _load_or_fit_neighbor_model(spark, data_dir, saved).predict(
        user_crop_pairs, error
    )
    return predictions.withColumn(
        "cf_score", F.expr(normalized_rating_sql("predicted_rating"))
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, neighbor_model: str | None = None
) -> DataFrame:
    """Predict each user's ratings for the crops recommended to them."""
    return _predict_recommended_crop_ratings(spark, data_dir, neighbor_model)


def approx_predict_ratings(
    spark: SparkSession,
    data_dir: str,
    error: float = 0.1,
    neighbor_model: str | None = None,
) -> DataFrame:
    """Approximate each user's ratings for their recommended crops when there are too many users for the exact job.

    The worst-case standard error is about ``error`` stars. The ``basis`` column always matches the exact job.
    """
    return _predict_recommended_crop_ratings(spark, data_dir, neighbor_model, error)


def recommend_unrated_crops(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    user_id: str | None = None,
    neighbor_model: str | None = None,
) -> DataFrame:
    """Recommend unrated crops to each user, or only to ``user_id``, based on ratings from similar users."""
    return _load_or_fit_neighbor_model(spark, data_dir, neighbor_model).suggestions(
        count, _build_user_filter_df(spark, user_id)
    )


def cross_validate_rating_model(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Cross-validate the factor model over five folds and return out-of-fold predictions with per-fold errors."""
    ratings = filter_valid_ratings(_read_rating_log(spark, data_dir)).select(
        "user_id", "crop", "rated_at", "rating"
    )
    if not enough_ratings(ratings.count(), strict):
        prediction_fields = (
            "fold int, predicted_rating double, fold_rmse double, fold_mae double"
        )
        return create_local_df(
            spark,
            [],
            f"user_id string, crop string, rated_at timestamp_ntz, rating double, {prediction_fields}",
        )
    fold_ratings = factors.assign_folds(ratings)
    predictions = checkpoint(
        factors.factorize(
            fold_ratings, factors.EXPLICIT_PARAMS, FOLDS
        ).predict_left_out(fold_ratings)
    )
    return predictions.join(
        broadcast_if_small(_compute_fold_errors(predictions)), "fold"
    ).selectExpr(
        *ratings.columns,
        "fold",
        "predicted_rating",
        "rmse AS fold_rmse",
        "mae AS fold_mae",
    )


def retrain_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Retrain and save the ``rating_model``, log the run, and predict every user's rating of every crop.

    The five cross-validation models reported in ``rating_model_folds`` are fitted in the same passes over the data.
    """
    ratings = filter_valid_ratings(_read_rating_log(spark, data_dir)).select(
        "user_id", "crop", "rating"
    )
    out_of_range_sql = (
        f"count_if(rating NOT BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING})"
    )
    rating_count, out_of_range_count = ratings.selectExpr(
        "count(*)", out_of_range_sql
    ).first()
    if not enough_ratings(rating_count, strict):
        return create_local_df(
            spark,
            [],
            "user_id string, crop string, times_rated bigint, predicted_rating double",
        )
    if out_of_range_count:
        logger.warning(
            "%d ratings lie outside %d to %d.",
            out_of_range_count,
            LOWEST_RATING,
            HIGHEST_RATING,
        )
    out_dir, fold_ratings = resolve_output_dir(spark, out_dir), factors.assign_folds(
        ratings
    )
    model_path = f"{out_dir}/rating_model"
    factorization = factors.factorize(
        fold_ratings, factors.EXPLICIT_PARAMS, (factors.NO_FOLD, *FOLDS)
    )
    fold_errors, _ = run_concurrently(
        lambda: materialize(
            _compute_fold_errors(factorization.predict_left_out(fold_ratings))
        ),
        lambda: factorization.model().save(spark, model_path),
    )
    training_run = fold_errors.selectExpr(
        "localtimestamp() AS trained_at",
        "'collaborative_filtering' AS model_type",
        "'alternating_least_squares' AS algorithm",
        f"{rating_count}L AS ratings",
        "avg(rmse) AS rmse",
    ).withColumn("model_path", F.lit(model_path))
    run_concurrently(
        lambda: write_csv(fold_errors, f"{out_dir}/rating_model_folds"),
        lambda: training_log(spark, out_dir).append(training_run),
    )
    scores = factors.FactorModel.load(spark, model_path).score_all()
    return scores.join(
        ratings.groupBy("user_id", "crop").count(), ["user_id", "crop"], "left"
    ).selectExpr(
        "user_id",
        "crop",
        "coalesce(count, 0) AS times_rated",
        "score AS predicted_rating",
    )


def train_implicit_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Learn every user's affinity for every crop, treating ratings as implicit feedback.

    Saves the ``implicit_model`` and writes the matrix density and training errors to ``implicit_model_fit``.
    """
    ratings = filter_valid_ratings(_read_rating_log(spark, data_dir))
    if not enough_ratings(ratings.count(), strict):
        return create_local_df(
            spark, [], "user_id string, crop string, strength double, score double"
        )
    out_dir = resolve_output_dir(spark, out_dir)
    factors.factorize(ratings, factors.IMPLICIT_PARAMS).model().save(
        spark, f"{out_dir}/implicit_model"
    )
    strengths = ratings.groupBy("user_id", "crop").agg(
        F.sum("rating").alias("strength")
    )
    scores = factors.FactorModel.load(spark, f"{out_dir}/implicit_model").score_all()
    scored_pairs = scores.join(strengths, ["user_id", "crop"], "left")
    error_metrics = factors.error_metrics("if(strength > 0, 1, 0)", "score")
    write_csv(
        scored_pairs.agg(
            F.expr("count(strength) / count(*) AS density"), *error_metrics
        ),
        f"{out_dir}/implicit_model_fit",
    )
    return scored_pairs.selectExpr(
        "user_id", "crop", "coalesce(strength, 0) AS strength", "score"
    )
