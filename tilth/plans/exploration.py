"""Jobs that profile the samples before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.measurements import (
    ACCEPTED_RANGES,
    MEASUREMENTS,
    has_all_measurements,
)
from tilth.operators import profiling
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.passes import run_concurrently
from tilth.operators.requirements import crop_means
from tilth.operators.statistics import TrainingStatistics
from tilth.sources.sinks import write_csv, write_reports, write_table
from tilth.sources.storage import resolve_output_dir
from tilth.sources.tables import read_samples, read_table


def explore_samples_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics per measurement, including exact quartiles, and write the profiling reports.

    Also writes ``explored_samples``, a copy of all samples for downstream jobs.
    """
    out_dir, samples = resolve_output_dir(spark, out_dir), read_samples(spark, data_dir)
    rounded_columns = [F.round(name, 2).alias(name) for name in MEASUREMENTS]
    reports = {
        "missing_values": profiling.null_counts(samples),
        "samples_per_crop": profiling.class_balance(samples),
        "humidity_above_100": samples.where("humidity > 100"),
        "crop_means": crop_means(samples).select("crop", *rounded_columns),
    }
    summary_stats, *_ = run_concurrently(
        lambda: profiling.describe(samples),
        lambda: write_reports(out_dir, reports),
        lambda: write_table(samples, f"{out_dir}/explored_samples"),
    )
    return summary_stats


def sample_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all samples, distinct crops and trainable samples (those with a label and all measurements)."""
    by_label = read_samples(spark, data_dir).groupBy("label")
    return by_label.agg(
        F.count("*").alias("samples"),
        F.count_if(has_all_measurements()).alias("measured"),
    ).selectExpr(
        "coalesce(sum(samples), 0) AS total_samples",
        "count(label) AS total_crops",
        "coalesce(sum(if(label IS NULL, 0, measured)), 0) AS trainable_samples",
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the samples, with the total in the '*' row."""
    return profiling.null_counts(read_samples(spark, data_dir))


def crop_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per crop and check the training data for class imbalance."""
    return profiling.class_balance(read_samples(spark, data_dir))


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measurements and flag the five strongest."""
    return profiling.correlations(read_samples(spark, data_dir)).selectExpr(
        "*", "place <= 5 AS in_top_five"
    )


def measurement_histograms(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram of each measurement, per crop and overall (crop '*')."""
    return (
        profiling.histograms(read_samples(spark, data_dir), bins, "label")
        .withColumn("crop", profiling.explode_with_overall("label"))
        .groupBy("measurement", "crop", "bin", "bin_start", "bin_end")
        .agg(F.sum("count").alias("samples"))
    )


def box_plot_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the readings outside their measurement's box-plot fences and write the ``box_plots`` report."""
    samples = read_samples(spark, data_dir)
    fences = profiling.box_plot_fences(samples)
    bounds = {
        row.measurement: (row.lower_fence, row.upper_fence) for row in fences.collect()
    }
    outliers = profiling.find_out_of_bounds_readings(
        samples, bounds, "sample_id"
    ).selectExpr(
        "sample_id",
        "measurement",
        "reading",
        "if(reading < low, 'low', 'high') AS side",
        "low AS lower_fence",
        "high AS upper_fence",
    )
    outlier_counts = outliers.groupBy("measurement").agg(F.count("*").alias("outliers"))
    box_plots = fences.join(outlier_counts, "measurement", "left").fillna(0, "outliers")
    write_csv(box_plots.coalesce(1), f"{resolve_output_dir(spark, out_dir)}/box_plots")
    return outliers


def out_of_range_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample readings outside the request form's accepted ranges, such as humidity above 100."""
    out_of_range = profiling.find_out_of_bounds_readings(
        read_samples(spark, data_dir), ACCEPTED_RANGES, "sample_id", "label"
    )
    violated_bound_expr = "if(reading < low, low, high) AS broken_bound"
    return out_of_range.selectExpr(
        "sample_id", "measurement", "label", "reading", violated_bound_expr
    )


def frequent_crop_samples(
    spark: SparkSession, data_dir: str, crops: int = 11
) -> DataFrame:
    """Return all samples of the most frequent crops for comparison."""
    samples = read_samples(spark, data_dir)
    top_crops = profiling.class_balance(samples).where(F.col("place") <= crops)
    top_crop_samples = samples.join(
        broadcast_if_small(
            top_crops.selectExpr("crop AS label", "place AS crop_place")
        ),
        "label",
    )
    return top_crop_samples.select(
        "sample_id", "label", "crop_place", "n", "p", "k", "temperature", "rainfall"
    )


def approx_crop_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per crop and measurement in a single scan."""
    return profiling.sketch_quartiles(read_samples(spark, data_dir))


def region_generalization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the training data covers each site's conditions well enough to make recommendations."""
    training_stats = TrainingStatistics.fit(read_samples(spark, data_dir))
    site_coverage = profiling.with_training_coverage(
        read_table(spark, data_dir, "sites"), training_stats
    )
    return site_coverage.select("site_id", "in_range", "typical", "verdict", "concerns")
