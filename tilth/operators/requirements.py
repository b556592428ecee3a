"""Build and query the crop requirements table, which has one row per crop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions import grades
from tilth.functions.measurements import (
    MEASUREMENTS,
    DISPLAY_NAMES,
    lookup_by_measurement,
)
from tilth.operators.bounded import MAX_CROPS, materialize, broadcast_if_small
from tilth.operators.scaling import StandardizedPoints
from tilth.operators.statistics import unpivot_measurement_structs, summarize

# Measurement and statistic abbreviations used in the column names of the requirements table.
COLUMN_PREFIXES = {
    name: "temp" if name == "temperature" else name for name in MEASUREMENTS
}
STAT_SUFFIXES = {"mean": "avg", "minimum": "min", "maximum": "max", "std": "std"}
# A measurement separates two crops poorly when their ranges overlap by more than this percentage.
HIGH_OVERLAP_PCT = 80


def _filter_labelled(samples_df: DataFrame) -> DataFrame:
    return samples_df.where("label IS NOT NULL").withColumnRenamed("label", "crop")


def crop_summaries(samples_df: DataFrame) -> DataFrame:
    """Return one row per crop with a struct of summary statistics for each measurement."""
    return summarize(_filter_labelled(samples_df), "crop")


def flatten_summaries(summaries_df: DataFrame) -> DataFrame:
    """Flatten crop summary structs into the schema of the requirements table."""
    stat_exprs = [
        f"{name}.{statistic} AS {prefix}_{suffix}"
        for name, prefix in COLUMN_PREFIXES.items()
        for statistic, suffix in STAT_SUFFIXES.items()
    ]
    return summaries_df.selectExpr("crop", *stat_exprs)


def crop_requirements(samples_df: DataFrame) -> DataFrame:
    """Return one row per crop with the mean, min, max and sample standard deviation of each measurement."""
    return flatten_summaries(crop_summaries(samples_df))


def requirements_by_measurement(samples_df: DataFrame) -> DataFrame:
    """Return summary statistics with one row per crop and measurement. Supports streaming DataFrames."""
    return unpivot_measurement_structs(crop_summaries(samples_df), "crop")


def crop_means(samples_df: DataFrame) -> DataFrame:
    """Average each measurement per crop, keeping the measurement column names."""
    return (
        _filter_labelled(samples_df)
        .groupBy("crop")
        .agg(*[F.avg(name).alias(name) for name in MEASUREMENTS])
    )


def crop_points(samples_df: DataFrame) -> StandardizedPoints:
    """Return a vector of means per crop, standardised across the crops that have all seven."""
    return StandardizedPoints.of(materialize(crop_means(samples_df)), "crop")


def sorted_crop_list() -> Column:
    """Collect a group's crop names into a sorted array. Expects one row per crop."""
    return F.sort_array(F.collect_list("crop"))


def classify_requirements(requirements_df: DataFrame) -> DataFrame:
    """Classify each crop by its nitrogen, climate and water requirements."""
    nitrogen_category = grades.nutrient_grade(
        "n_avg", "Low N (Nitrogen Fixers)", "Medium N", "High N (Heavy Feeders)"
    )
    return requirements_df.select(
        "crop",
        "n_avg",
        "temp_avg",
        "rainfall_avg",
        nitrogen_category.alias("nitrogen_category"),
        grades.climate_type("temp_avg", "rainfall_avg").alias("climate_type"),
        grades.water_requirement("rainfall_avg").alias("water_requirement"),
    )


def crops_by_class(requirements_df: DataFrame) -> DataFrame:
    """Count and list the crops in each nitrogen class and each climate type."""
    category_by_scheme = F.create_map(
        F.lit("nitrogen"),
        grades.nutrient_grade("n_avg", "Low N Crops", "Medium N Crops", "High N Crops"),
        F.lit("climate"),
        grades.climate_type("temp_avg", "rainfall_avg"),
    )
    return (
        requirements_df.select(
            "crop", F.explode(category_by_scheme).alias("scheme", "category")
        )
        .groupBy("scheme", "category")
        .agg(
            F.count("*").alias("crop_count"),
            F.array_join(sorted_crop_list(), ", ").alias("crops"),
        )
    )


def assign_rotation_stages(requirements_df: DataFrame) -> DataFrame:
    """Group crops into rotation stages: nitrogen fixers, then heavy feeders on the enriched soil, then the rest."""
    return (
        requirements_df.groupBy(
            F.expr(
                "CASE WHEN n_avg < 50 THEN 1 WHEN n_avg > 80 THEN 2 ELSE 3 END AS stage"
            )
        )
        .agg(F.count("*").alias("crop_count"), sorted_crop_list().alias("crops"))
        .selectExpr(
            "stage",
            "elt(stage, 'nitrogen_fixing', 'heavy_feeder', 'moderate_feeder') AS role",
            "crop_count",
            "crops",
        )
    )


def overall_ranges(requirements_df: DataFrame) -> DataFrame:
    """Compute the mean, min and max of each measurement across crops, weighting all crops equally."""
    stats_template = "struct(avg({0}_avg) AS overall_avg, min({0}_min) AS overall_min, max({0}_max) AS overall_max)"
    wide_df = requirements_df.selectExpr(
        *[
            f"{stats_template.format(prefix)} AS {name}"
            for name, prefix in COLUMN_PREFIXES.items()
        ]
    )
    return unpivot_measurement_structs(wide_df).select(
        lookup_by_measurement(DISPLAY_NAMES).alias("feature"),
        "overall_avg",
        "overall_min",
        "overall_max",
    )


def join_on_observed_ranges(
    requests_df: DataFrame, requirements_df: DataFrame
) -> DataFrame:
    """Join each request to the crops whose observed ranges contain all of its measurements.

    Each crop is exploded into the 25 mm rainfall buckets that its range overlaps; the outer buckets are open-ended.
    Using the bucket as a join key enables a hash join, which compares a request only with the crops in its bucket.
    """
    format_bucket = "int(least(greatest({}, 0), 500) / 25)".format
    buckets_expr = f"explode(sequence({format_bucket('rainfall_min')}, {format_bucket('rainfall_max')})) AS band"
    range_conditions = [
        f"{name} BETWEEN {prefix}_min AND {prefix}_max"
        for name, prefix in COLUMN_PREFIXES.items()
    ]
    join_condition = F.expr(
        " AND ".join([f"{format_bucket('rainfall')} = band", *range_conditions])
    )
    return requests_df.join(
        broadcast_if_small(requirements_df.selectExpr("*", buckets_expr)),
        join_condition,
    ).drop("band")


def self_join_crops(crops_df: DataFrame, *group_cols: str) -> DataFrame:
    """Pair each crop with every other crop in its group, adding that crop's row as the ``other`` struct.

    Expects one row per crop in each group, so the output size depends only on the crop catalogue.
    The query fails if a group has more than ``MAX_CROPS`` crops.
    """
    catalogue = F.collect_list(F.struct(*crops_df.columns)).over(
        Window.partitionBy(*group_cols)
    )
    size_check_expr = f"if(size(catalogue) <= {MAX_CROPS}, catalogue, raise_error('More than {MAX_CROPS} crops.'))"
    return (
        crops_df.withColumn("catalogue", catalogue)
        .selectExpr(*crops_df.columns, f"explode({size_check_expr}) AS other")
        .where("other.crop != crop")
    )


def closest_crops(pairs_df: DataFrame, distance: Column, top_n: int) -> DataFrame:
    """Keep each crop's ``top_n`` pairs with the smallest ``distance``, adding ``place`` and ``similar_crop``."""
    rank = F.row_number().over(
        Window.partitionBy("crop").orderBy(distance, "other.crop")
    )
    ranked_df = pairs_df.withColumns(
        {"place": rank, "similar_crop": F.col("other.crop")}
    )
    return ranked_df.where(F.col("place") <= top_n)


def find_nutrient_substitutes(means_df: DataFrame, top_n: int) -> DataFrame:
    """Find the ``top_n`` most similar crops for each crop by Manhattan distance over mean N, P and K."""
    nutrients = ["n", "p", "k"]
    difference_cols = {
        f"{name}_difference": F.expr(f"abs({name} - other.{name})")
        for name in nutrients
    }
    pairs_df = (
        self_join_crops(means_df.select("crop", *nutrients).dropna())
        .withColumns(difference_cols)
        .withColumn("total_difference", F.expr(" + ".join(difference_cols)))
    )
    closest_df = closest_crops(pairs_df, F.round("total_difference", 2), top_n)
    return closest_df.select(
        "crop", "place", "similar_crop", *difference_cols, "total_difference"
    )


def range_overlaps(long_requirements_df: DataFrame) -> DataFrame:
    """Compute the percentage overlap of the observed ranges for each crop pair and measurement."""
    overlap_expr = "(least(maximum, other.maximum) - greatest(minimum, other.minimum))"
    mean_range_expr = "(((maximum - minimum) + (other.maximum - other.minimum)) / 2)"
    return (
        self_join_crops(long_requirements_df.where("samples > 0"), "measurement")
        .where("crop < other.crop")
        .selectExpr(
            "crop AS crop_a",
            "other.crop AS crop_b",
            "measurement",
            "mean AS mean_a",
            "other.mean AS mean_b",
            "abs(mean - other.mean) AS difference",
            f"if({overlap_expr} > 0, 100 * {overlap_expr} / {mean_range_expr}, 0) AS overlap_pct",
        )
        .withColumn("high_overlap", F.round("overlap_pct", 9) > HIGH_OVERLAP_PCT)
    )
