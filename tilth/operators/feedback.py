"""Transformations for farmer interactions, ratings and expert reviews. Interactions must already be deduplicated."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions import actions
from tilth.functions.grades import confidence_category
from tilth.functions.rules import in_validated_region, normalized_location
from tilth.operators.profiling import explode_with_overall
from tilth.operators.skew import add_row_numbers
from tilth.operators.statistics import TrainingStatistics

LOWEST_RATING, HIGHEST_RATING = 1, 5
# Minimum ratings to train a model, and the interval at which personalisation starts and retraining is due.
MIN_RATINGS = 20
MILESTONE_INTERVAL = 50
# Harvest grade labels for ratings of one to five stars.
HARVEST_GRADES = ("Failed", "Poor", "Average", "Good", "Excellent")
# Accuracy on past plantings that a location must exceed before recommendations are rolled out there.
MIN_ROLLOUT_ACCURACY = 0.85
# The theta sketch of distinct users keeps the 2^14 smallest hashes, for a standard error below one percent.
SKETCH_BITS = 14


def loggable_interactions(interactions: DataFrame) -> DataFrame:
    """Fill missing ``crop_planted`` from the action and convert empty strings to null, except in the key column."""
    filled = interactions.withColumn(
        "crop_planted", F.coalesce("crop_planted", actions.planted_crop())
    )
    string_columns = [
        name
        for name, dtype in filled.dtypes
        if dtype == "string" and name != "interaction_id"
    ]
    return filled.withColumns(
        {name: F.expr(f"nullif({name}, '')") for name in string_columns}
    )


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Keep an expert's alternative and reason only where they disagree."""
    disagrees = F.col("expert_agreement") == "Disagree"
    detail_columns = ("expert_alternative", "expert_reason")
    return reviews.withColumns(
        {name: F.when(disagrees, F.col(name)) for name in detail_columns}
    )


def derive_implicit_ratings(interactions: DataFrame) -> DataFrame:
    """Derive implicit rating-log rows from known users planting or rejecting the recommended crop."""
    return interactions.select(
        "user_id",
        F.col("recommended_crop").alias("crop"),
        actions.implied_rating().alias("rating"),
        F.lit("implicit").alias("rating_type"),
        "interaction_id",
        F.col("logged_at").alias("rated_at"),
        F.lit(True).alias("added"),
    ).where("user_id IS NOT NULL AND rating IS NOT NULL")


def build_receipts(submissions: DataFrame, logged_count: int) -> DataFrame:
    """Grade submitted ratings and number the accepted ones chronologically, continuing from ``logged_count``.

    Only whole-star ratings are accepted. Exact duplicates count separately, distinguished by ``submission``.
    """
    tiebreakers = ["user_id", "crop", "rating", "interaction_id", "submission"]
    grade = F.coalesce(
        *(
            F.when(F.col("rating") == stars, label)
            for stars, label in enumerate(HARVEST_GRADES, 1)
        )
    )
    graded = submissions.select(
        "*", grade.alias("grade"), grade.isNotNull().alias("accepted")
    )
    epoch_micros = F.expr(
        "double(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', rated_at))"
    )
    numbered = add_row_numbers(
        graded.where("accepted").withColumn("moment", epoch_micros),
        [],
        ["moment", "rated_at", *tiebreakers],
    )
    total = F.col("row_no") + logged_count
    return numbered.unionByName(
        graded.where("NOT accepted"), allowMissingColumns=True
    ).select(
        *graded.columns,
        total.alias("total_ratings"),
        (total % MILESTONE_INTERVAL).eqNullSafe(0).alias("at_milestone"),
    )


def get_past_plantings(interactions: DataFrame) -> DataFrame:
    """Return interactions that have a ``place_name`` and a ``planted_crop``, both trimmed and lowercased."""
    planted_crop = F.lower(F.trim(F.coalesce("crop_planted", actions.planted_crop())))
    normalized = interactions.withColumns(
        {"place_name": normalized_location(), "planted_crop": planted_crop}
    )
    return normalized.where("place_name IS NOT NULL AND planted_crop != ''")


def evaluate_rollout_by_place(cases: DataFrame) -> DataFrame:
    """Compute the case count and accuracy per ``place_name``, and flag locations above the rollout threshold."""
    agg_exprs = F.count("*").alias("place_cases"), F.avg("is_correct").alias(
        "place_accuracy"
    )
    passed = F.col("place_accuracy") > MIN_ROLLOUT_ACCURACY
    return (
        cases.groupBy("place_name").agg(*agg_exprs).withColumn("place_passed", passed)
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user and rating."""
    return ratings.where("user_id IS NOT NULL AND rating IS NOT NULL")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and crop, breaking timestamp ties by the highest rating.

    Using ``max`` allows map-side aggregation, and results can be merged repeatedly in any order.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "crop")
        .agg(F.expr("max(struct(rated_at, rating)) AS latest"))
        .select("user_id", "crop", "latest.rating", "latest.rated_at")
    )


def split_into_periods(
    df: DataFrame, time_column: str, num_periods: int
) -> list[DataFrame]:
    """Split a log into ``num_periods`` equal time ranges, using filters that are pushed down to the scan."""
    min_ts, max_ts = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_ts is None:
        return []
    bounds = [
        min_ts + (max_ts - min_ts) * i / num_periods for i in range(num_periods)
    ] + [max_ts + timedelta.resolution]
    filter_template = f"{time_column} >= TIMESTAMP_NTZ '{{}}' AND {time_column} < TIMESTAMP_NTZ '{{}}'"
    return [
        df.where(filter_template.format(start, end)) for start, end in pairwise(bounds)
    ]


def rating_quality_summary(ratings: DataFrame) -> DataFrame:
    """Summarise a rating log's size, distribution, sparsity and invalid values in a single row."""
    in_range = f"rating BETWEEN {LOWEST_RATING} AND {HIGHEST_RATING}"
    stars = range(LOWEST_RATING, HIGHEST_RATING + 1)
    agg_exprs = [
        "count(*) AS entries",
        "count(rating) AS rated",
        "sum(rating) AS total",
        "min(rating) AS lowest",
        "max(rating) AS highest",
        f"count_if(NOT {in_range}) AS strays",
        *[
            f"count_if({in_range} AND floor(rating) = {star}) AS stars_{star}"
            for star in stars
        ],
    ]
    user_crop_stats = ratings.groupBy("user_id", "crop").agg(*map(F.expr, agg_exprs))
    return user_crop_stats.selectExpr(
        "coalesce(sum(entries), 0) AS ratings",
        "count(DISTINCT user_id) AS users",
        "count(DISTINCT crop) AS crops",
        "min(lowest) AS min_rating",
        "max(highest) AS max_rating",
        "try_divide(sum(total), sum(rated)) AS mean_rating",
        "coalesce(sum(entries - rated), 0) AS missing",
        "coalesce(sum(strays), 0) AS out_of_range",
        f"array({', '.join(f'coalesce(sum(stars_{star}), 0)' for star in stars)}) AS star_counts",
        "try_divide(count(user_id, crop), count(DISTINCT user_id) * count(DISTINCT crop)) AS density",
    ).selectExpr(
        "*",
        f"ratings >= {MIN_RATINGS} AS can_train",
        f"ratings >= {MILESTONE_INTERVAL} AS personalization_active",
        f"ratings > 0 AND ratings % {MILESTONE_INTERVAL} = 0 AS at_milestone",
    )


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Compute rating count, mean and latest timestamp overall, per crop and per user. Supports streaming input."""
    scopes = "stack(3, 'all', '*', 'crop', crop, 'user', user_id) AS (scope, name)"
    return (
        ratings.selectExpr(scopes, "rating", "rated_at")
        .where("name IS NOT NULL")
        .groupBy("scope", "name")
        .agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users per crop. The '*' row is the union of the per-crop sketches."""
    # Hash user IDs first because the sketch ignores empty strings.
    sketch = f"theta_sketch_agg(if(user_id IS NULL, NULL, xxhash64(user_id)), {SKETCH_BITS}) AS raters"
    return (
        ratings.groupBy("crop")
        .agg(F.count("*").alias("ratings"), F.expr(sketch))
        .withColumn("crop", explode_with_overall("crop"))
        .groupBy("crop")
        .agg(
            F.sum("ratings").alias("ratings"),
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(raters, {SKETCH_BITS})) AS users"
            ),
        )
    )


def summarize_user_activity(interactions: DataFrame) -> DataFrame:
    """Return each user's interaction and planting counts, first and last timestamps, and most planted crop."""
    per_crop = (
        interactions.where("user_id IS NOT NULL")
        .groupBy("user_id", actions.planted_crop().alias("crop"))
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS visits",
                    "min(logged_at) AS since",
                    "max(logged_at) AS until",
                ),
            )
        )
    )
    return per_crop.groupBy("user_id").agg(
        F.sum("visits").alias("interaction_count"),
        F.min("since").alias("first_at"),
        F.max("until").alias("last_at"),
        F.expr("sum(if(crop IS NULL, 0, visits)) AS plantings"),
        F.expr(
            "min(if(crop IS NULL, NULL, struct(-visits, since, crop))).crop AS most_planted"
        ),
    )


def uptake_by_place(
    interactions: DataFrame, training_stats: TrainingStatistics
) -> DataFrame:
    """Summarise validation status, recommendation uptake and unusual inputs per location."""
    return (
        interactions.withColumn("place_name", normalized_location())
        .where("place_name IS NOT NULL")
        .groupBy("place_name")
        .agg(
            in_validated_region(F.col("place_name")).alias("validated"),
            F.count("*").alias("interaction_count"),
            F.count_if(actions.is_planted()).alias("planted"),
            F.count_if(actions.is_rejected()).alias("rejected"),
            F.avg("confidence").alias("avg_confidence"),
            F.count_if(training_stats.is_unusual()).alias("unusual"),
        )
    )


def expert_agreement(reviews: DataFrame) -> DataFrame:
    """Count expert verdicts per recommended crop and confidence category, with the most suggested alternative."""
    verdicts = ("Agree", "Disagree", "Uncertain")
    counts = (
        normalize_reviews(reviews)
        .groupBy(
            F.col("model_recommendation").alias("crop"),
            confidence_category("model_confidence", "Unknown").alias(
                "confidence_category"
            ),
            "expert_agreement",
            F.col("expert_alternative").alias("instead"),
        )
        .count()
    )
    return counts.groupBy("crop", "confidence_category").agg(
        F.sum("count").alias("reviews"),
        *[
            F.expr(
                f"sum(if(expert_agreement = '{verdict}', count, 0)) AS {verdict.lower()}"
            )
            for verdict in verdicts
        ],
        F.expr(
            "sum(if(expert_agreement = 'Agree', count, 0)) / sum(count) AS agree_share"
        ),
        F.expr(
            "min(if(instead IS NULL, NULL, struct(-count, instead))).instead AS top_alternative"
        ),
    )
