"""Jobs that build the dashboard datasets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tilth.functions import grades
from tilth.functions.measurements import MEASUREMENTS, has_all_measurements
from tilth.models.classifier import Classifier
from tilth.models.serving import publish_serving_model
from tilth.models.splits import hold_out
from tilth.operators.bounded import materialize, create_local_df
from tilth.operators.evaluation import predictions_from_scores, build_leaderboard
from tilth.operators.passes import repartition_if_small, run_concurrently
from tilth.operators.requirements import crop_means, crop_requirements
from tilth.sources.sinks import read_csv, write_csv
from tilth.sources.storage import resolve_output_dir
from tilth.sources.tables import filter_complete_samples, read_samples, read_table

_SCORED_ROWS_PER_TASK = 8_192


def _export_csv(rows: DataFrame, path: str) -> int:
    """Write a DataFrame as CSV and return its row count."""
    observation = Observation()
    write_csv(rows.observe(observation, F.count("*").alias("rows")), path)
    return observation.get["rows"]


def export_dashboard_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every sample with the serving classifier and export the dashboard's four CSV tables.

    Writes their row counts to ``dashboard/row_counts``. Returns the predictions read back from CSV.
    """
    out_dir, samples = resolve_output_dir(spark, out_dir), read_samples(spark, data_dir)
    train_df, test_df = hold_out(filter_complete_samples(samples))
    classifier, requirements = run_concurrently(
        lambda: Classifier.load(spark, publish_serving_model(train_df, out_dir)),
        lambda: materialize(crop_requirements(samples)),
    )
    predictions = (
        classifier.predict(
            repartition_if_small(
                samples, classifier.encoder.scaler.row_count, _SCORED_ROWS_PER_TASK
            )
        )
        .select(
            *samples.columns,
            F.when(has_all_measurements(), F.col("predicted_crop")).alias(
                "predicted_crop"
            ),
            F.when(has_all_measurements(), F.round("confidence", 2)).alias(
                "confidence"
            ),
        )
        .selectExpr("*", "if(label = predicted_crop, 1, 0) AS correct_prediction")
    )
    test_predictions = classifier.predict(test_df).selectExpr(
        "*", "'svm' AS model", "label AS true_crop"
    )
    categories = read_table(spark, data_dir, "crop_categories")
    exports = {
        "predictions": predictions,
        "crop_requirements": requirements,
        "model_performance": build_leaderboard(test_predictions).drop("is_best"),
        "crop_categories": requirements.select("crop").join(categories, "crop", "left"),
    }
    export_dir = f"{out_dir}/dashboard"
    row_counts = run_concurrently(
        *(
            partial(_export_csv, df, f"{export_dir}/{name}")
            for name, df in exports.items()
        )
    )
    row_counts_df = create_local_df(
        spark, zip(exports, row_counts), "export string, row_count bigint"
    )
    write_csv(row_counts_df.coalesce(1), f"{export_dir}/row_counts")
    return read_csv(spark, f"{export_dir}/predictions", predictions.schema).drop(
        *MEASUREMENTS
    )


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's summary metrics and its most recommended crops."""
    avg_columns = ("confidence", "n", "p", "k")
    predicted_crop_totals = (
        predictions_from_scores(read_table(spark, data_dir, "trial_scores"))
        .groupBy("model", "predicted_crop")
        .agg(
            F.count("*").alias("trials"),
            F.collect_set("true_crop").alias("true_crops"),
            *[F.sum(name).alias(name) for name in ("is_correct", *avg_columns)],
        )
        .selectExpr("*", "trials = max(trials) OVER (PARTITION BY model) AS leads")
    )
    metric_exprs = (
        "sum(trials) AS total_samples",
        "bigint(size(array_distinct(flatten(collect_list(true_crops))))) AS total_crops",
        "sum(is_correct) AS correct_predictions",
        "sum(is_correct) / sum(trials) AS prediction_accuracy",
        *[f"sum({name}) / sum(trials) AS avg_{name}" for name in avg_columns],
        "sort_array(collect_list(predicted_crop) FILTER (WHERE leads)) AS most_recommended",
    )
    model_metrics = predicted_crop_totals.groupBy("model").agg(
        *map(F.expr, metric_exprs)
    )
    return model_metrics.selectExpr(
        "*", "avg(prediction_accuracy) OVER () AS avg_model_accuracy"
    )


def dashboard_crop_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard card per classifier and crop from trial statistics, crop requirements and category."""
    trial_stats = (
        predictions_from_scores(read_table(spark, data_dir, "trial_scores"))
        .groupBy("model", F.col("true_crop").alias("crop"))
        .agg(
            F.count("*").alias("trials"),
            *[F.avg(name).alias(name) for name in ("is_correct", *MEASUREMENTS)],
        )
    )
    means = crop_means(read_samples(spark, data_dir))
    requirements = means.selectExpr(
        "crop", "n AS required_n", "rainfall AS required_rainfall"
    )
    return (
        trial_stats.join(read_table(spark, data_dir, "crop_categories"), "crop", "left")
        .join(requirements, "crop", "left")
        .select(
            "model",
            "crop",
            "trials",
            F.col("is_correct").alias("accuracy"),
            F.format_string(
                "%s N, %s P, %s K", *map(grades.nutrient_grade, "npk")
            ).alias("npk_category"),
            grades.climate_type("temperature", "rainfall", "Warm & Wet").alias(
                "climate_type"
            ),
            "category",
            "economic_value",
            "required_n",
            "required_rainfall",
        )
    )
