"""Turn each request's class probabilities into ranked, constrained and explained recommendations.

Requests must be unique. Each request stays a single row, or explodes into a few rows in the same partition, and is
joined to the per-crop tables with size-checked broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.grades import deviation_pct_sql, first_match, fit
from tilth.functions.measurements import MEASUREMENTS, has_all_measurements
from tilth.functions.resources import (
    EXCLUSION_RULES,
    RESOURCE_REQUIREMENTS_SQL,
    cost_plan_columns,
)
from tilth.functions.rules import matching_rule_codes, reading_band
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.feedback import HIGHEST_RATING, LOWEST_RATING
from tilth.operators.skew import salted_join
from tilth.operators.statistics import (
    OUTLIER_DISCOUNT_FACTOR,
    OUTLIER_Z_THRESHOLD,
    TrainingStatistics,
    unpivot_readings,
)

# Number of top-ranked crops checked against a request's limits, and number for which a rejection is explained.
NUM_CANDIDATES = 10
NUM_EXPLAINED = 5
# Number of the classifier's top crops stored with a recommendation.
NUM_SHOWN = 3
# A rating above this threshold boosts confidence by one eighth for each star over it.
LIKED_RATING_THRESHOLD = 3.4
BOOST_PER_STAR = 1 / 8
# Classifier and rating weights in the blended score, and the default for a missing rating.
MODEL_WEIGHT, RATING_WEIGHT = 0.6, 0.4
NEUTRAL_RATING = 3
UNKNOWN_CROP = "Unknown"
_IS_LIKED_SQL = f"method = 'svm_only' AND round(rating, 9) > {LIKED_RATING_THRESHOLD}"
_BOOSTED_CONFIDENCE_SQL = f"least(confidence * (1 + (round(rating, 9) - {LIKED_RATING_THRESHOLD}) * {BOOST_PER_STAR}), 100)"


def normalized_rating_sql(rating: str) -> str:
    """Return a SQL expression that rescales a rating to the range [0, 1]."""
    return f"(({rating} - {LOWEST_RATING}) / {HIGHEST_RATING - LOWEST_RATING})"


def explode_ranking(requests: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each request's ``ranking`` into one row per entry, with ``place``, ``crop`` and ``confidence``.

    An unscored request produces one row with a null crop.
    """
    entries = requests.selectExpr(
        "request_id", *keep_cols, "posexplode_outer(ranking) AS (index, entry)"
    )
    return entries.selectExpr(
        "request_id",
        *keep_cols,
        "index + 1 AS place",
        "entry.crop",
        "100 * entry.prob AS confidence",
    )


def compare_costs(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the cost plan for each crop in a request's ``ranking``."""
    candidates = explode_ranking(requests).join(
        broadcast_if_small(resources), "crop", "left"
    )
    return candidates.select(
        "request_id", "place", "crop", "confidence", *cost_plan_columns()
    )


def _check_constraints(
    requests: DataFrame, resources: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the candidate crops with their exclusion ``reasons`` and a running count of feasible crops."""
    candidates = requests.withColumn("ranking", F.slice("ranking", 1, NUM_CANDIDATES))
    running_window = (
        "OVER (PARTITION BY request_id ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    return (
        explode_ranking(candidates, "limits", *keep_cols)
        .join(broadcast_if_small(resources), "crop", "left")
        .withColumns(
            {
                "reasons": matching_rule_codes(EXCLUSION_RULES),
                "limited": F.isnotnull("limits"),
            }
        )
        .selectExpr("*", "size(reasons) = 0 AS feasible")
        .selectExpr("*", f"count_if(feasible) {running_window} AS feasible_no")
    )


def get_rejected_crops(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the top crops in ``ranking`` that violate a request's limits, flagging requests with no feasible crop."""
    nothing_feasible = (
        "max(feasible_no) OVER (PARTITION BY request_id) = 0 AS nothing_feasible"
    )
    return (
        _check_constraints(requests, resources)
        .selectExpr(
            "request_id", "crop", "place", "confidence", "reasons", nothing_feasible
        )
        .where(f"place <= {NUM_EXPLAINED} AND size(reasons) > 0")
    )


def select_feasible_crop(
    requests: DataFrame, resources: DataFrame, num_runners_up: int = 0
) -> DataFrame:
    """Return each request's ``recommended_crop`` (the first in ``ranking`` within its limits) and ``method``.

    If no crop is feasible, the crop and ``confidence`` are null. ``runners_up`` lists the next feasible crops,
    and ``excluded`` lists the top infeasible ones with their reasons. ``top_crops`` and ``top_confidences``
    hold the top of the ranking regardless of the limits.
    """
    collect_sql = "sort_array(collect_list(struct(place, crop, confidence, reasons, needs)) FILTER (WHERE {})) AS {}".format
    candidates = (
        _check_constraints(requests, resources, "user_id")
        .where(
            f"place <= {NUM_EXPLAINED} OR feasible AND feasible_no <= {1 + num_runners_up}"
        )
        .withColumn("needs", F.expr(RESOURCE_REQUIREMENTS_SQL))
        .fillna({"crop": UNKNOWN_CROP, "confidence": 0.0})
        .withColumn(
            "method",
            first_match(
                {"error": "place IS NULL", "constrained": "limited"}, "svm_only"
            ),
        )
    )
    agg_exprs = (
        "max(crop) FILTER (WHERE feasible AND feasible_no = 1) AS recommended_crop",
        "max(confidence) FILTER (WHERE feasible AND feasible_no = 1) AS confidence",
        collect_sql(
            f"feasible AND feasible_no BETWEEN 2 AND {1 + num_runners_up}", "runners_up"
        ),
        collect_sql("NOT feasible", "excluded"),
        collect_sql(f"place <= {NUM_SHOWN}", "best"),
    )
    grouped = candidates.groupBy("request_id", "user_id", "method").agg(
        *map(F.expr, agg_exprs)
    )
    return grouped.selectExpr(
        "* EXCEPT (best)",
        "best.crop AS top_crops",
        "best.confidence AS top_confidences",
    )


def get_top_user_crops(advice: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``crop``) pairs, where ``crop`` is the first entry in ``top_crops``."""
    return advice.selectExpr("user_id", "get(top_crops, 0) AS crop").dropna().distinct()


def _with_user_ratings(
    requests: DataFrame, users: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add ``likings``, a crop-to-rating map, to requests from ``users``; it is null for all other requests."""
    entries_sql = "collect_list(struct(crop, rating)) FILTER (WHERE crop IS NOT NULL)"
    ratings_by_user = users.join(ratings, "user_id", "left").groupBy("user_id")
    rating_maps = ratings_by_user.agg(
        F.expr(f"map_from_entries({entries_sql}) AS likings")
    )
    return salted_join(requests, rating_maps, "user_id", salt="request_id")


def boost_liked_crops(advice: DataFrame, ratings: DataFrame) -> DataFrame:
    """Boost the confidence of unconstrained advice when the user's ``rating`` of ``top_crops[0]`` is high.

    Adds ``cf_score`` (the normalized rating), ``boosted_by_cf`` (whether it is high) and, on boosted rows, ``match_pct``.
    """
    column_exprs = {
        "confidence": f"if({_IS_LIKED_SQL}, {_BOOSTED_CONFIDENCE_SQL}, confidence)",
        "method": f"if({_IS_LIKED_SQL}, 'hybrid', method)",
        "cf_score": normalized_rating_sql("rating"),
        "boosted_by_cf": f"coalesce(rating > {LIKED_RATING_THRESHOLD}, false)",
        "match_pct": f"if({_IS_LIKED_SQL}, 100 * {normalized_rating_sql('rating')}, NULL)",
    }
    rating_maps = ratings.groupBy("user_id").agg(
        F.expr("map_from_entries(collect_list(struct(crop, rating))) AS likings")
    )
    return (
        salted_join(advice, rating_maps, "user_id", salt="request_id")
        .withColumn("rating", F.expr("round(likings[get(top_crops, 0)], 9)"))
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .drop("likings")
    )


def with_rating_boost(
    advice: DataFrame, ratings: DataFrame, known_users: DataFrame, suffix: str
) -> DataFrame:
    """Add the ``rating`` of ``top_crops[0]``, its ``basis``, and the updated ``method`` and ``confidence``.

    All four column names end in ``suffix``. Only ratings from ``known_users``, which must be unique, trigger a boost.
    """
    flagged_ratings = ratings.join(
        known_users.withColumn("known", F.lit(True)), "user_id", "left"
    )
    keyed_ratings = flagged_ratings.selectExpr(
        "array(user_id, crop) AS pair", "rating", "basis", "known"
    )
    keyed_advice = advice.withColumn(
        "pair", F.expr("array(user_id, get(top_crops, 0))")
    )
    return salted_join(
        keyed_advice, keyed_ratings, "pair", salt="request_id"
    ).selectExpr(
        *advice.columns,
        f"rating AS rating_{suffix}",
        f"coalesce(basis, 'none') AS basis_{suffix}",
        f"if(known AND {_IS_LIKED_SQL}, 'hybrid', method) AS method_{suffix}",
        f"if(known AND {_IS_LIKED_SQL}, {_BOOSTED_CONFIDENCE_SQL}, confidence) AS confidence_{suffix}",
    )


def blend_with_ratings(
    requests: DataFrame, users: DataFrame, ratings: DataFrame, top_n: int
) -> DataFrame:
    """Return each request's ``top_n`` crops in ``probs``, blending probability with rating for ``users``."""
    rating_sql = normalized_rating_sql(f"coalesce(likings[crop], {NEUTRAL_RATING})")
    score_sql = f"if(likings IS NULL, prob, {MODEL_WEIGHT} * prob + {RATING_WEIGHT} * {rating_sql}) AS score"
    rank = F.row_number().over(
        Window.partitionBy("request_id").orderBy(F.round("score", 9).desc(), "crop")
    )
    return (
        _with_user_ratings(requests, users, ratings)
        .selectExpr("request_id", "likings", "inline(probs)")
        .selectExpr(
            "request_id",
            "crop",
            score_sql,
            "if(likings IS NULL, 'svm_only', 'hybrid') AS method",
        )
        .select("request_id", rank.alias("place"), "crop", "score", "method")
        .where(F.col("place") <= top_n)
    )


def explain_readings(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Compare each reading with the ideal value for the request's ``crop`` and with the general band."""
    ideals = unpivot_readings(means, "crop").withColumnRenamed("reading", "ideal")
    joined = unpivot_readings(requests, "request_id", "crop").join(
        broadcast_if_small(ideals), ["crop", "measurement"], "left"
    )
    return joined.select(
        "request_id",
        "measurement",
        "crop",
        "reading",
        "ideal",
        F.expr(deviation_pct_sql("reading", "ideal")).alias("deviation_pct"),
        fit("reading", "ideal").alias("fit"),
        reading_band().alias("band"),
    )


def find_outlier_readings(
    requests: DataFrame, training_stats: TrainingStatistics, *keep_cols: str
) -> DataFrame:
    """Return the readings whose z-score exceeds the outlier threshold, with their expected range."""
    expected_ranges = {
        name: training_stats.typical_range(name) for name in MEASUREMENTS
    }
    checks = [
        F.struct(
            F.lit(name).alias("measurement"),
            F.col(name).alias("reading"),
            training_stats.z_score(name).alias("z_score"),
            F.lit(low).cast("double").alias("expected_low"),
            F.lit(high).cast("double").alias("expected_high"),
        )
        for name, (low, high) in expected_ranges.items()
    ]
    return requests.select("request_id", F.inline(F.array(*checks)), *keep_cols).where(
        F.col("z_score") > OUTLIER_Z_THRESHOLD
    )


def apply_prediction_guardrails(
    predictions: DataFrame, training_stats: TrainingStatistics
) -> DataFrame:
    """Suppress predictions for incomplete requests and discount the confidence for outliers."""
    is_complete = has_all_measurements()
    return predictions.withColumns(
        {
            "recommended_crop": F.when(is_complete, F.col("predicted_crop")).otherwise(
                UNKNOWN_CROP
            ),
            "confidence": F.when(is_complete, F.col("confidence")).otherwise(0.0),
            "unusual": training_stats.is_unusual(),
        }
    ).withColumn(
        "adjusted_confidence",
        F.expr(f"if(unusual, {OUTLIER_DISCOUNT_FACTOR} * confidence, confidence)"),
    )


def with_fact_sheets(df: DataFrame, crop_col: str, profiles: DataFrame) -> DataFrame:
    """Add the lowercased ``crop``, ``has_profile`` and the crop's fact sheet, using placeholders if it is missing."""
    fact_sheets = broadcast_if_small(profiles.withColumn("has_profile", F.lit(True)))
    placeholders = {name: "N/A" for name in profiles.columns if name != "crop"}
    placeholders |= {
        "description": "No description available for this crop.",
        "has_profile": False,
    }
    return (
        df.withColumn("crop", F.lower(crop_col))
        .join(fact_sheets, "crop", "left")
        .fillna(placeholders)
    )
