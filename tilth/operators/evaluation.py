"""Classifier evaluation over a predictions table.

A predictions table has ``model``, ``true_crop``, ``predicted_crop``, ``is_correct`` and ``confidence``.
Reports first aggregate it to a few rows per model and crop; windows and list aggregations run only on those rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.grades import CONFIDENCE_CATEGORIES, confidence_category
from tilth.functions.measurements import MEASUREMENTS
from tilth.functions.scores import crop_probability, top_confidence, top_crop
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.profiling import explode_with_overall
from tilth.operators.skew import add_row_numbers
from tilth.operators.statistics import unpivot_measurement_structs
from tilth.session import task_count

# Candidate confidence thresholds, in percent, for accepting a recommendation without review.
CONFIDENCE_THRESHOLDS = (50, 60, 70, 75, 80, 85, 90, 95)
# Recommendations need no review at or above the trusted accuracy; crops below the weak accuracy need more data.
TRUSTED_ACCURACY_PCT = 99
WEAK_ACCURACY_PCT = 90


def predictions_from_scores(scored: DataFrame) -> DataFrame:
    """Build the predictions table from ``probs``, keeping only rows with a known ``true_crop``."""
    return (
        scored.where("true_crop IS NOT NULL")
        .withColumns({"predicted_crop": top_crop(), "confidence": top_confidence()})
        .withColumns(
            {
                "is_correct": F.expr("int(predicted_crop = true_crop)"),
                "confidence_category": confidence_category("confidence"),
                "true_crop_prob": crop_probability("true_crop"),
            }
        )
    )


def with_error_numbers(predictions: DataFrame) -> DataFrame:
    """Add ``error_no``, which numbers each model's errors in ``trial_id`` order and is null for correct rows."""
    errors = add_row_numbers(
        predictions.where("is_correct = 0"), ["model"], ["trial_id"]
    )
    numbered = errors.withColumnRenamed("row_no", "error_no").drop("group_rows")
    return numbered.unionByName(
        predictions.where("is_correct = 1"), allowMissingColumns=True
    )


def expand_probabilities(predictions: DataFrame, crops: Sequence[str]) -> DataFrame:
    """Replace ``probs`` with one column per crop. Names that differ only in case get a numeric suffix."""
    name_counts: Counter[str] = Counter()
    prob_map, prob_columns = F.col("probs"), []
    for crop in crops:
        name_counts[crop.lower()] += 1
        suffix = (
            f"#{name_counts[crop.lower()]}" if name_counts[crop.lower()] > 1 else ""
        )
        prob_columns.append(prob_map[crop].alias(f"prob_{crop}{suffix}"))
    other_columns = [name for name in predictions.columns if name != "probs"]
    return predictions.withColumn("probs", F.map_from_entries("probs")).select(
        *other_columns, *prob_columns
    )


def _aggregate(
    df: DataFrame, group_columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return df.groupBy(*group_columns).agg(*map(F.expr, agg_exprs))


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the non-empty cells of each model's confusion matrix, with their summed confidence."""
    group_columns = ["model", "true_crop", "predicted_crop"]
    return _aggregate(
        predictions,
        group_columns,
        "count(*) AS trials",
        "sum(confidence) AS confidence_sum",
    )


def _per_crop_counts(predictions: DataFrame) -> DataFrame:
    """Compute actual, predicted and true positive counts and confidence sums per model and crop."""
    unpivoted = confusion_counts(predictions).selectExpr(
        "*",
        "true_crop = predicted_crop AS hit",
        "stack(2, true_crop, true, predicted_crop, false) AS (crop, is_true)",
    )
    return _aggregate(
        unpivoted,
        ["model", "crop"],
        "sum(if(is_true, trials, 0)) AS actual",
        "sum(if(is_true, 0, trials)) AS predicted",
        "sum(if(is_true AND hit, trials, 0)) AS hits",
        "sum(if(is_true AND hit, confidence_sum, 0)) AS hit_confidence",
        "sum(if(is_true AND NOT hit, confidence_sum, 0)) AS miss_confidence",
    )


def build_leaderboard(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 per model, and flag the most accurate model."""
    return _aggregate(
        _per_crop_counts(predictions),
        ["model"],
        "sum(actual) AS trials",
        "sum(hits) / sum(actual) AS accuracy",
        "avg(coalesce(try_divide(hits, predicted), 0)) AS macro_precision",
        "avg(coalesce(try_divide(hits, actual), 0)) AS macro_recall",
        "avg(2 * hits / (actual + predicted)) AS macro_f1",
    ).selectExpr(
        "*", "row_number() OVER (ORDER BY accuracy DESC, model) = 1 AS is_best"
    )


def summarize_errors(predictions: DataFrame, top_n: int = 10) -> DataFrame:
    """Summarise each model's errors: count, mean confidence and the most missed and wrongly predicted crops."""

    def top_crops_sql(error_count_expr: str) -> str:
        ranked = f"sort_array(collect_list(struct(-({error_count_expr}), crop)) FILTER (WHERE {error_count_expr} > 0))"
        return f"slice({ranked}.crop, 1, {top_n})"

    return _aggregate(
        _per_crop_counts(predictions),
        ["model"],
        "sum(hits) AS correct",
        "sum(actual - hits) AS errors",
        "100 * sum(actual - hits) / sum(actual) AS error_pct",
        "try_divide(sum(miss_confidence), sum(actual - hits)) AS error_confidence",
        "try_divide(sum(hit_confidence), sum(hits)) AS correct_confidence",
        f"{top_crops_sql('actual - hits')} AS most_missed",
        f"{top_crops_sql('predicted - hits')} AS most_wrongly_predicted",
    )


def get_first_errors(predictions: DataFrame, limit: int) -> DataFrame:
    """Return each model's first ``limit`` errors by ``trial_id``. The limit is also applied within each task."""
    error_no = F.row_number().over(Window.partitionBy("model").orderBy("trial_id"))
    output_columns = [
        "trial_id",
        *MEASUREMENTS,
        "true_crop",
        "predicted_crop",
        "confidence",
        "true_crop_prob",
    ]
    errors = predictions.where("is_correct = 0").select(
        "model", error_no.alias("error_no"), *output_columns
    )
    return errors.where(F.col("error_no") <= limit)


def _count_by_condition(
    predictions: DataFrame, key_column: str, conditions: dict[str, str]
) -> DataFrame:
    """Count matching and correct predictions per model and condition. ``conditions`` is keyed by SQL literals."""
    count_structs = ", ".join(
        f"""struct({key} AS {key_column}, count_if({condition}) AS predictions,
                   count_if({condition} AND is_correct = 1) AS correct)"""
        for key, condition in conditions.items()
    )
    wide = _aggregate(
        predictions,
        ["model"],
        "count(*) AS total",
        f"array({count_structs}) AS tallies",
    )
    return wide.selectExpr("model", "total", "inline(tallies)")


def accuracy_by_confidence(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per model and confidence category, including empty categories."""
    conditions = {
        f"'{name}'": f"confidence_category = '{name}'" for name in CONFIDENCE_CATEGORIES
    }
    return _count_by_condition(
        predictions, "confidence_category", conditions
    ).selectExpr(
        "* EXCEPT (total)",
        "try_divide(100 * correct, predictions) AS accuracy_pct",
        "100 - try_divide(100 * correct, predictions) AS error_pct",
    )


def threshold_sweep(
    predictions: DataFrame, thresholds: Sequence[int] = CONFIDENCE_THRESHOLDS
) -> DataFrame:
    """Compute coverage and accuracy per confidence threshold, and flag the lowest that meets the trusted accuracy."""
    conditions = {
        str(threshold): f"confidence >= {threshold}" for threshold in thresholds
    }
    lowest_trusted = f"min(if(accuracy_pct >= {TRUSTED_ACCURACY_PCT}, threshold, NULL)) OVER (PARTITION BY model)"
    return (
        _count_by_condition(predictions, "threshold", conditions)
        .where("predictions > 0")
        .selectExpr(
            "model",
            "threshold",
            "predictions",
            "predictions - correct AS errors",
            "100 * predictions / total AS coverage_pct",
            "100 * correct / predictions AS accuracy_pct",
        )
        .selectExpr("*", f"threshold <=> {lowest_trusted} AS recommended")
    )


def confidence_distribution(predictions: DataFrame, bins: int) -> DataFrame:
    """Count correct and incorrect predictions in equal-width confidence bins from 0 to 100, omitting empty bins."""
    binned = predictions.withColumn(
        "bin", F.expr(f"least(int(confidence * {bins} / 100), {bins - 1})")
    )
    counts = _aggregate(
        binned,
        ["model", "bin"],
        "sum(is_correct) AS correct",
        "sum(1 - is_correct) AS errors",
    )
    edges = [f"bin * 100 / {bins} AS bin_start", f"(bin + 1) * 100 / {bins} AS bin_end"]
    return counts.selectExpr("model", "bin", *edges, "correct", "errors")


def full_confusion_matrix(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Build each model's dense confusion matrix, row-normalised overall and among its ``top_n`` most missed crops."""
    model_crops = predictions.selectExpr(
        "model", "explode(array_append(probs.crop, true_crop)) AS crop"
    )
    grid = (
        _aggregate(model_crops.distinct(), ["model"], "collect_list(crop) AS crops")
        .selectExpr("model", "crops", "explode(crops) AS true_crop")
        .selectExpr("model", "true_crop", "explode(crops) AS predicted_crop")
    )
    row_window = "OVER (PARTITION BY model, true_crop)"
    return (
        grid.join(confusion_counts(predictions), grid.columns, "left")
        .selectExpr(*grid.columns, "coalesce(trials, 0) AS trials")
        .repartition("model")
        .selectExpr(
            "*", f"sum(if(true_crop = predicted_crop, 0, trials)) {row_window} AS wrong"
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY model ORDER BY wrong DESC, true_crop) AS badness",
        )
        .selectExpr(
            "*",
            f"collect_set(if(badness <= {top_n}, true_crop, NULL)) OVER (PARTITION BY model) AS worst",
        )
        .selectExpr(
            "*",
            f"if(badness <= {top_n} AND array_contains(worst, predicted_crop), trials, NULL) AS seen",
        )
        .selectExpr(
            *grid.columns,
            "trials",
            f"coalesce(try_divide(trials, sum(trials) {row_window}), 0) AS row_share",
            f"try_divide(seen, sum(seen) {row_window}) AS focus_share",
        )
    )


def rank_confused_pairs(predictions: DataFrame) -> DataFrame:
    """Rank the off-diagonal cells of each model's confusion matrix and add the reverse pair's error count."""
    pair_key = (
        "model, least(true_crop, predicted_crop), greatest(true_crop, predicted_crop)"
    )
    return (
        confusion_counts(predictions)
        .repartition("model")
        .selectExpr("*", f"sum(trials) OVER (PARTITION BY {pair_key}) AS mutual_errors")
        .where("true_crop != predicted_crop")
        .selectExpr(
            "model",
            "true_crop",
            "predicted_crop",
            "trials AS errors",
            "mutual_errors - trials AS reverse_errors",
            "mutual_errors",
            "row_number() OVER (PARTITION BY model ORDER BY trials DESC, true_crop, predicted_crop) AS place",
        )
    )


def crop_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per model and true crop."""
    return _aggregate(
        predictions.withColumnRenamed("true_crop", "crop"),
        ["model", "crop"],
        "count(*) AS trials",
        "sum(is_correct) AS correct",
        "count(*) - sum(is_correct) AS errors",
        "100 * sum(is_correct) / count(*) AS accuracy_pct",
        "avg(confidence) AS avg_confidence",
    )


def compare_measurements_by_outcome(predictions: DataFrame) -> DataFrame:
    """Compare measurement means and standard deviations of incorrect and correct rows, per crop and overall."""
    stats_template = """struct(
        avg(if(is_correct = 0, {0}, NULL)) AS error_mean, std(if(is_correct = 0, {0}, NULL)) AS error_std,
        avg(if(is_correct = 1, {0}, NULL)) AS correct_mean, std(if(is_correct = 1, {0}, NULL)) AS correct_std
    ) AS {0}"""
    exploded = predictions.withColumn("crop", explode_with_overall("true_crop"))
    wide = _aggregate(
        exploded, ["model", "crop"], *map(stats_template.format, MEASUREMENTS)
    )
    return unpivot_measurement_structs(wide, "model", "crop").selectExpr(
        "*", "error_mean - correct_mean AS difference"
    )


def weighted_vote(scored: DataFrame) -> DataFrame:
    """Predict one crop per trial by soft voting, weighting each model's probabilities by its accuracy.

    The probability arrays are shuffled once, before exploding; later steps reuse the ``trial_id`` partitioning.
    """
    accuracies = _aggregate(
        predictions_from_scores(scored), ["model"], "avg(is_correct) AS weight"
    )
    votes = (
        scored.join(broadcast_if_small(accuracies.where("weight > 0")), "model")
        .repartition(task_count(scored.sparkSession), "trial_id")
        .selectExpr(
            "trial_id",
            "weight",
            "probs",
            "int(count(*) OVER (PARTITION BY trial_id)) AS models",
            "sum(weight) OVER (PARTITION BY trial_id) AS total_weight",
        )
        .selectExpr("* EXCEPT (probs)", "inline(probs)")
    )
    scores = _aggregate(
        votes,
        ["trial_id", "models", "crop"],
        "sum(weight * prob) / max(total_weight) AS score",
    )
    rank = F.row_number().over(
        Window.partitionBy("trial_id").orderBy(F.round("score", 9).desc(), "crop")
    )
    top_ranked = scores.withColumn("place", rank).where("place = 1")
    return top_ranked.selectExpr(
        "trial_id", "models", "crop AS predicted_crop", "100 * score AS confidence"
    )
