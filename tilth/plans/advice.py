"""Crop recommendation jobs for farmers' requests. Redelivered requests are deduplicated.

Pass ``model`` to score with the classifier saved at that path instead of training one. Pass ``rating_model``
to predict ratings with a saved factor model instead of user-based collaborative filtering, which keeps the
job's cost linear in the number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions import wording
from tilth.functions.features import climate_shift_columns
from tilth.functions.measurements import MEASUREMENTS, has_all_measurements
from tilth.functions.rules import (
    PLAUSIBILITY_RULES,
    WARNING_RULES,
    matching_rule_codes,
    matching_scenarios,
)
from tilth.functions.scores import ranking, top_confidence, top_crop
from tilth.models.adviser import Adviser
from tilth.models.classifier import Classifier
from tilth.models.factors import FactorModel
from tilth.models.serving import (
    SERVING_LEARNER,
    neighbor_path,
    publish_neighbor_model,
    publish_serving_model,
)
from tilth.models.user_neighbors import NeighborModel
from tilth.operators import advice
from tilth.operators.advice_sheet import build_advice_sheets
from tilth.operators.bounded import create_local_df
from tilth.operators.neighbors import SearchParams, nearest_neighbors
from tilth.operators.passes import run_concurrently
from tilth.operators.requirements import crop_means
from tilth.operators.scaling import Scaler
from tilth.operators.statistics import OUTLIER_DISCOUNT_FACTOR, TrainingStatistics
from tilth.plans import feedback
from tilth.sources import tables
from tilth.sources.manifest import is_saved
from tilth.sources.sinks import write_csv, write_table
from tilth.sources.storage import checkpoint, resolve_output_dir, make_scratch_dir

# Minimum number of interactions a user needs before their ranking is blended with ratings.
MIN_INTERACTIONS_FOR_BLENDING = 3
_RECOMMENDATION_COLUMNS = ("request_id", "recommended_crop", "confidence", "method")
_PERSONALIZATION_COLUMNS = (
    "top_crops",
    "top_confidences",
    "cf_score",
    "boosted_by_cf",
    "match_pct",
)


def _read_training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.filter_complete_samples(tables.read_samples(spark, data_dir))


def _read_complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_requests(spark, data_dir, has_all_measurements()).select(
        "request_id", *MEASUREMENTS
    )


def _read_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        tables.read_table(spark, data_dir, "interactions").select("user_id").distinct()
    )


def _get_active_users_and_ratings(
    spark: SparkSession, data_dir: str, rating_model: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the users with a request and enough interactions for blending, and predicted ratings covering them."""
    interactions = (
        tables.read_table(spark, data_dir, "interactions")
        .select("user_id", "interaction_id")
        .distinct()
    )
    active_users = (
        interactions.groupBy("user_id")
        .count()
        .where(F.col("count") >= MIN_INTERACTIONS_FOR_BLENDING)
        .select("user_id")
    )
    requesting_users = (
        tables.read_table(spark, data_dir, "farm_requests").select("user_id").distinct()
    )
    if rating_model:
        return active_users.join(requesting_users, "user_id"), _predict_factor_ratings(
            spark, rating_model
        )
    users, model = run_concurrently(
        lambda: checkpoint(active_users.join(requesting_users, "user_id")),
        lambda: _fit_neighbor_model(spark, data_dir),
    )
    return users, model.predictions(users)


def _fit_neighbor_model(spark: SparkSession, data_dir: str) -> NeighborModel:
    return NeighborModel.fit(tables.read_table(spark, data_dir, "crop_ratings"))


def _predict_factor_ratings(spark: SparkSession, rating_model: str) -> DataFrame:
    return (
        FactorModel.load(spark, rating_model)
        .score_all()
        .withColumnRenamed("score", "rating")
    )


def _write_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None, rating_model: str | None
) -> DataFrame:
    """Select and write each request's recommended crop. Ratings are only computed for known users' top crops."""
    requests = tables.read_scored_requests(
        spark, data_dir, ranking(advice.NUM_CANDIDATES), keep_unscored=True
    )
    resources = tables.read_resources(spark, data_dir)
    selected_crops, neighbor_model = run_concurrently(
        lambda: checkpoint(
            advice.select_feasible_crop(requests, resources).drop("runners_up")
        ),
        lambda: None if rating_model else _fit_neighbor_model(spark, data_dir),
    )
    user_crop_pairs = advice.get_top_user_crops(selected_crops).join(
        _read_known_users(spark, data_dir), "user_id"
    )
    if rating_model:
        ratings = _predict_factor_ratings(spark, rating_model).join(
            user_crop_pairs, user_crop_pairs.columns
        )
    else:
        ratings = neighbor_model.ratings_of(user_crop_pairs)
    recommendations = advice.boost_liked_crops(selected_crops, ratings).select(
        *_RECOMMENDATION_COLUMNS,
        *_PERSONALIZATION_COLUMNS,
        wording.personalized_sentence().alias("explanation"),
        F.when(F.isnull("recommended_crop"), F.col("excluded")).alias("excluded"),
    )
    return write_table(
        recommendations, f"{resolve_output_dir(spark, out_dir)}/recommendations"
    )


def _fit_classifier(
    spark: SparkSession, data_dir: str, model: str | None
) -> Classifier:
    if model:
        return Classifier.load(spark, model)
    return Classifier.fit(_read_training_samples(spark, data_dir), SERVING_LEARNER)


def score_requests(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict class probabilities for each complete request, in the ``request_scores`` schema.

    Saving the result as that table lets the other advice jobs run without an external classifier.
    """
    scored = _fit_classifier(spark, data_dir, model).predict(
        _read_complete_requests(spark, data_dir), "request_id"
    )
    return scored.select("request_id", "probs")


def recommend_crops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 3,
    model: str | None = None,
) -> DataFrame:
    """Return the top ``count`` crops for each complete request, using a classifier trained on the samples.

    Writes the model and ``crop_rankings``, the full crop ranking for each request.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    model = model or publish_serving_model(
        _read_training_samples(spark, data_dir), out_dir
    )
    ranked = advice.explode_ranking(
        score_requests(spark, data_dir, model).select("request_id", ranking())
    )
    return write_table(ranked, f"{out_dir}/crop_rankings").where(
        F.col("place") <= count
    )


def climate_change_rescore(
    spark: SparkSession,
    data_dir: str,
    warming: float = 2.0,
    rainfall_change: float = -10.0,
    model: str | None = None,
) -> DataFrame:
    """Compare each request's prediction before and after a climate shift (warmer and drier by default)."""
    classifier = _fit_classifier(spark, data_dir, model)
    baseline = classifier.predict(
        _read_complete_requests(spark, data_dir), "request_id"
    ).selectExpr(
        "request_id",
        *MEASUREMENTS,
        "predicted_crop AS crop_now",
        "confidence AS confidence_now",
    )
    return classifier.predict(
        baseline.withColumns(climate_shift_columns(warming, rainfall_change)),
        "request_id",
    ).selectExpr(
        "request_id",
        "temperature AS new_temperature",
        "rainfall AS new_rainfall",
        "crop_now",
        "confidence_now",
        "predicted_crop AS crop_after",
        "confidence AS confidence_after",
        "crop_now != predicted_crop AS changed",
    )


def approx_nearest_samples(
    spark: SparkSession, data_dir: str, count: int = 5, reach: float = 0.5
) -> DataFrame:
    """Find each request's approximate nearest neighbours among the labelled samples; ``reach=1`` is exact."""
    samples = _read_training_samples(spark, data_dir)
    vector = Scaler.fit(samples).vector().alias("vector")
    requests = _read_complete_requests(spark, data_dir).select(
        F.col("request_id").alias("query_id"), vector
    )
    points = samples.select(F.col("sample_id").alias("neighbor_id"), "label", vector)
    neighbors = nearest_neighbors(requests, points, SearchParams(count, reach=reach))
    return neighbors.selectExpr(
        "query_id AS request_id",
        "place",
        "neighbor_id AS sample_id",
        "label",
        "distance",
    )


def hybrid_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rating_model: str | None = None,
) -> DataFrame:
    """Recommend one crop per request from classifier scores, resource constraints and collaborative filtering.

    The ``recommendations`` output table also includes the top three crops, the user's preference score, an
    explanation and, when no crop is feasible, the excluded crops.
    """
    return _write_recommendations(spark, data_dir, out_dir, rating_model).select(
        *_RECOMMENDATION_COLUMNS
    )


def advise_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | None = None,
    neighbor_model: str | None = None,
) -> DataFrame:
    """Generate hybrid recommendations for raw requests from a saved classifier and a saved neighbour model.

    If neither path is given, both models are trained and saved first; otherwise no samples or ratings are read. Writes
    ``advice``, which includes the top three crops and an explanation, and ``active_models``, the models used.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if not model and not neighbor_model:
        model, neighbor_model = run_concurrently(
            lambda: publish_serving_model(
                _read_training_samples(spark, data_dir), out_dir
            ),
            lambda: publish_neighbor_model(
                tables.read_table(spark, data_dir, "crop_ratings"), out_dir
            ),
        )
    adviser = Adviser.load(spark, model, neighbor_model)
    requests = tables.read_requests(spark, data_dir)
    recommendations = adviser.advise(
        requests,
        _read_known_users(spark, data_dir),
        tables.read_resources(spark, data_dir),
    )
    active_models = [
        ("classifier", model, bool(adviser.classifier)),
        ("neighbors", neighbor_model, bool(adviser.neighbors)),
    ]
    write_csv(
        create_local_df(
            spark, active_models, "model string, path string, active boolean"
        ),
        f"{out_dir}/active_models",
    )
    return write_table(recommendations, f"{out_dir}/advice").select(
        "request_id", "user_id", "probs", *_RECOMMENDATION_COLUMNS[1:], "cf_score"
    )


def retrain_from_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge user feedback into ``rating_log``, retrain ``neighbor_model`` and compare the recommendations.

    Each scored request is evaluated with a baseline model trained on ``crop_ratings`` alone and with the retrained one.
    """
    out_dir, known_users = resolve_output_dir(spark, out_dir), _read_known_users(
        spark, data_dir
    )

    def publish_and_load_model(
        ratings: DataFrame, target_dir: str, strict: bool = False
    ) -> NeighborModel | None:
        path = publish_neighbor_model(ratings, target_dir, strict)
        return path and NeighborModel.load(spark, path)

    # The baseline must never overwrite a model that is already being served, even temporarily.
    baseline_dir = (
        make_scratch_dir(spark) if is_saved(spark, neighbor_path(out_dir)) else out_dir
    )
    requests = tables.read_scored_requests(
        spark, data_dir, ranking(advice.NUM_CANDIDATES)
    )
    baseline_model, rating_log, selected_crops = run_concurrently(
        lambda: publish_and_load_model(
            tables.read_table(spark, data_dir, "crop_ratings"), baseline_dir
        ),
        lambda: feedback.log_implicit_ratings(spark, data_dir, out_dir),
        lambda: checkpoint(
            advice.select_feasible_crop(
                requests, tables.read_resources(spark, data_dir)
            )
        ),
    )

    def predict_top_crop_ratings(model: NeighborModel | None) -> DataFrame:
        if not model:
            return create_local_df(
                spark, [], "user_id string, crop string, rating double, basis string"
            )
        return checkpoint(model.ratings_of(advice.get_top_user_crops(selected_crops)))

    ratings_before, ratings_after = run_concurrently(
        lambda: predict_top_crop_ratings(baseline_model),
        lambda: predict_top_crop_ratings(
            publish_and_load_model(rating_log, out_dir, strict)
        ),
    )
    comparison = advice.with_rating_boost(
        advice.with_rating_boost(selected_crops, ratings_before, known_users, "before"),
        ratings_after,
        known_users,
        "after",
    )
    return comparison.selectExpr(
        "request_id",
        "user_id",
        "top_crops[0] AS top_crop",
        *(
            f"{name}_{suffix}"
            for suffix in ("before", "after")
            for name in ("rating", "basis")
        ),
        "recommended_crop",
        *(
            f"{name}_{suffix}"
            for suffix in ("before", "after")
            for name in ("method", "confidence")
        ),
    )


def explain_personalization(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rating_model: str | None = None,
) -> DataFrame:
    """Write and explain the recommendations: the top three crops, the user's preference score and its effect."""
    recommendations = _write_recommendations(spark, data_dir, out_dir, rating_model)
    valid_recommendations = recommendations.where(
        "method != 'error' AND recommended_crop IS NOT NULL"
    )
    return valid_recommendations.select(
        "request_id",
        "recommended_crop",
        "method",
        *_PERSONALIZATION_COLUMNS,
        "explanation",
    )


def blended_ranking(
    spark: SparkSession, data_dir: str, count: int = 3, rating_model: str | None = None
) -> DataFrame:
    """Re-rank crops for active users' requests by blending classifier scores with collaborative filtering ratings."""
    users, ratings = _get_active_users_and_ratings(spark, data_dir, rating_model)
    requests = tables.read_scored_requests(spark, data_dir, F.col("probs"))
    return advice.blend_with_ratings(requests, users, ratings, count)


def farmer_advisory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one ``advice_sheets`` row per request: crop, alternatives, reasons, warnings, costs and caveats."""
    sheets = build_advice_sheets(
        tables.read_scored_requests(spark, data_dir, ranking(), keep_unscored=True),
        tables.read_samples(spark, data_dir),
        tables.read_resources(spark, data_dir),
        tables.read_table(spark, data_dir, "crop_profiles"),
    )
    return write_table(sheets, f"{resolve_output_dir(spark, out_dir)}/advice_sheets")


def top_crops_with_costs(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Compare cost, labour and time to harvest for each request's top crops, and flag resource-intensive ones."""
    requests = tables.read_scored_requests(spark, data_dir, ranking(count))
    return advice.compare_costs(requests, tables.read_resources(spark, data_dir))


def excluded_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crops in each request's top five that violate its budget, labour, irrigation or time constraints."""
    constrained_requests = tables.read_scored_requests(
        spark, data_dir, ranking(advice.NUM_CANDIDATES), "limits IS NOT NULL"
    )
    return advice.get_rejected_crops(
        constrained_requests, tables.read_resources(spark, data_dir)
    )


def explain_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each request's top crop by comparing every reading with that crop's mean."""
    means = crop_means(tables.read_samples(spark, data_dir))
    return advice.explain_readings(
        tables.read_scored_requests(spark, data_dir, top_crop().alias("crop")), means
    )


def request_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extreme growing conditions and values that are probably input errors."""
    return tables.read_requests(spark, data_dir).select(
        "request_id",
        matching_rule_codes(WARNING_RULES).alias("warnings"),
        matching_rule_codes(PLAUSIBILITY_RULES).alias("implausible"),
    )


def climate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each request with its climate scenarios and rank the alternative crops for each."""
    requests = tables.read_scored_requests(
        spark, data_dir, ranking().crop.alias("crops"), keep_unscored=True
    )
    return requests.select("request_id", F.inline(matching_scenarios("crops"))).drop(
        "advice"
    )


def unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to the training data, with the request's discounted confidence."""
    training_stats = TrainingStatistics.fit(tables.read_samples(spark, data_dir))
    confidence = top_confidence().alias("confidence")
    requests = tables.read_scored_requests(
        spark, data_dir, confidence, training_stats.is_unusual(), keep_unscored=True
    )
    outliers = advice.find_outlier_readings(requests, training_stats, "confidence")
    return outliers.withColumn(
        "adjusted_confidence", F.col("confidence") * OUTLIER_DISCOUNT_FACTOR
    )


def recommended_crop_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each interaction to the profile of its recommended crop, and write ``profiled_crops``."""
    profiles = tables.read_table(spark, data_dir, "crop_profiles")
    write_csv(
        profiles.select("crop"), f"{resolve_output_dir(spark, out_dir)}/profiled_crops"
    )
    enriched = advice.with_fact_sheets(
        tables.read_interactions(spark, data_dir), "recommended_crop", profiles
    )
    return enriched.select(
        "interaction_id", "crop", "has_profile", *profiles.columns[1:]
    )
