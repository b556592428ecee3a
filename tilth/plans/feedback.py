"""Jobs that log and summarize farmer and expert feedback on recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS, has_all_measurements
from tilth.models.classifier import Classifier
from tilth.models.serving import publish_serving_model
from tilth.operators import feedback
from tilth.operators.intake import rating_journal, ingest_ratings, ingest_reactions
from tilth.operators.skew import salted_join
from tilth.operators.statistics import TrainingStatistics
from tilth.sources import logs
from tilth.sources.keyed_table import KeyedTable
from tilth.sources.sinks import write_csv
from tilth.sources.storage import checkpoint, resolve_output_dir
from tilth.sources.tables import (
    filter_complete_samples,
    read_interactions,
    read_new_reactions,
    read_samples,
    read_table,
)

_IS_EXPLICIT_RATING = "rating_type <=> 'explicit'"
_CURRENT_RATINGS_SCHEMA = (
    "user_id string, crop string, rating double, rated_at timestamp_ntz"
)


def _build_user_filter(user_id: str | None) -> Column:
    return F.isnotnull("user_id") if user_id is None else F.col("user_id") == user_id


def log_interactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append farmer interactions to the CSV ``interaction_log``, skipping duplicates, and return the full log."""
    out_dir = resolve_output_dir(spark, out_dir)
    log = logs.interaction_log(spark, out_dir)
    new_interactions = log.unseen(
        read_interactions(spark, data_dir), ["interaction_id"], same_time=True
    )
    logs.create_logs(spark, out_dir)
    log.append(feedback.loggable_interactions(new_interactions))
    return log.read()


def log_implicit_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append source ratings and implicit ratings from interactions to the ``rating_log``, unless already logged."""
    log = logs.rating_log(spark, resolve_output_dir(spark, out_dir))
    source_ratings = read_table(spark, data_dir, "crop_ratings").withColumn(
        "added", F.lit(False)
    )
    log.append(log.missing_copies(source_ratings))
    log.append(
        log.unseen(
            feedback.derive_implicit_ratings(read_interactions(spark, data_dir)),
            ["interaction_id"],
        )
    )
    return log.read()


def record_reactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign IDs and timestamps to ``new_reactions``, log each once with its implicit rating, and return the IDs."""
    return ingest_reactions(
        read_new_reactions(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def submit_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Ingest one batch of explicit ratings into the ``rating_log`` and return a receipt for each rating.

    Ratings already ingested in an earlier batch are skipped, unless the two ``batch`` names differ.
    """
    submissions = read_table(spark, data_dir, "crop_ratings").where(_IS_EXPLICIT_RATING)
    return ingest_ratings(submissions, resolve_output_dir(spark, out_dir), batch)


def log_explicit_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Seed the ``rating_log`` with the derived ratings, then ingest explicit ratings in chronological batches.

    Returns a receipt per submission and writes those that reach a retraining milestone to ``rating_milestones``.
    """
    out_dir, ratings = resolve_output_dir(spark, out_dir), read_table(
        spark, data_dir, "crop_ratings"
    )
    log = logs.rating_log(spark, out_dir)
    submissions = ratings.where(_IS_EXPLICIT_RATING)
    rating_journal(spark, out_dir).catch_up()
    log.append(
        log.missing_copies(
            ratings.where(f"NOT {_IS_EXPLICIT_RATING}").withColumn(
                "added", F.lit(False)
            )
        )
    )
    rating_batches = feedback.split_into_periods(submissions, "rated_at", batches) or [
        submissions
    ]
    receipts = reduce(
        DataFrame.unionByName,
        [ingest_ratings(batch, out_dir) for batch in rating_batches],
    )
    write_csv(
        receipts.where("at_milestone").select("rated_at", "total_ratings"),
        f"{out_dir}/rating_milestones",
    )
    return receipts


def log_expert_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a batch of expert reviews to the ``expert_log`` and return the full log.

    Not idempotent: reviews have no key and identical reviews each count, so every call appends its input.
    """
    log = logs.get_expert_log(spark, resolve_output_dir(spark, out_dir))
    log.create()
    log.append(
        feedback.normalize_reviews(read_table(spark, data_dir, "expert_feedback"))
    )
    return log.read()


def merge_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the rating log into the ``current_ratings`` table in chronological batches.

    The latest rating is kept regardless of arrival order, so batches can be safely replayed after an interruption.
    """
    path = f"{resolve_output_dir(spark, out_dir)}/current_ratings"
    key_columns = ("user_id", "crop")
    table = KeyedTable(
        spark,
        path,
        _CURRENT_RATINGS_SCHEMA,
        key_columns,
        resolve=feedback.latest_ratings,
    )
    for batch in feedback.split_into_periods(
        read_table(spark, data_dir, "crop_ratings"), "rated_at", batches
    ):
        table.upsert(feedback.latest_ratings(batch))
    return table.read()


def rating_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rating log's size, distribution, sparsity and invalid values, and whether retraining is due."""
    return feedback.rating_quality_summary(read_table(spark, data_dir, "crop_ratings"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users with a rating, per crop and overall (crop '*')."""
    return feedback.estimate_distinct_raters(
        read_table(spark, data_dir, "crop_ratings")
    )


def user_rating_history(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Rank each user's latest crop ratings from highest to lowest, optionally filtered by ``user_id``."""
    current_ratings = feedback.latest_ratings(
        read_table(spark, data_dir, "crop_ratings").where(_build_user_filter(user_id))
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, crop) AS place"
    )
    return current_ratings.selectExpr(
        "user_id", rank_expr, "crop", "rating", "rated_at"
    )


def user_history_summary(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Summarize each user's interaction count and most planted crops, optionally filtered by ``user_id``."""
    return feedback.summarize_user_activity(
        read_interactions(spark, data_dir, _build_user_filter(user_id))
    )


def regional_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each location's validation status, input deviation from the training data and recommendation uptake."""
    training_stats = TrainingStatistics.fit(read_samples(spark, data_dir))
    return feedback.uptake_by_place(read_interactions(spark, data_dir), training_stats)


def regional_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Backtest the serving classifier on past plantings and write per-location results to ``place_backtest``."""
    out_dir = resolve_output_dir(spark, out_dir)
    model = model or publish_serving_model(
        filter_complete_samples(read_samples(spark, data_dir)), out_dir
    )
    plantings = feedback.get_past_plantings(
        read_interactions(spark, data_dir, has_all_measurements())
    )
    planting_columns = ("interaction_id", "place_name", "planted_crop")
    predictions = Classifier.load(spark, model).predict(
        plantings.select(*planting_columns, *MEASUREMENTS), "interaction_id"
    )
    is_correct_expr = "int(lower(trim(predicted_crop)) = planted_crop) AS is_correct"
    results = checkpoint(
        predictions.selectExpr(*planting_columns, "predicted_crop", is_correct_expr)
    )
    location_metrics = checkpoint(feedback.evaluate_rollout_by_place(results))
    write_csv(location_metrics, f"{out_dir}/place_backtest")
    return salted_join(
        results, location_metrics, "place_name", salt="interaction_id"
    ).select(*results.columns, *location_metrics.columns[1:])


def expert_agreement_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expert agreement rate and suggested alternatives per crop and confidence level."""
    return feedback.expert_agreement(read_table(spark, data_dir, "expert_feedback"))
