"""Data profiling for sample tables. Every operator aggregates map-side and shuffles only summaries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.grades import first_match
from tilth.functions.measurements import MEASUREMENTS
from tilth.functions.rules import matching_values
from tilth.operators.bounded import create_local_df
from tilth.operators.passes import run_concurrently
from tilth.operators.quantiles import exact_quantiles
from tilth.operators.statistics import (
    TYPICAL_Z_THRESHOLD,
    TrainingStatistics,
    unpivot_measurement_structs,
    unpivot_readings,
)

QUARTILES = (0.25, 0.5, 0.75)
# Box-plot fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# Classes are balanced when the ratio of the largest to the smallest class size is below this value.
MAX_BALANCED_RATIO = 2
# A site needs at least this many typical measurements to pass the coverage check.
MIN_TYPICAL_MEASUREMENTS = 5

Bounds = Mapping[str, tuple[float | None, float | None]]


def describe(samples_df: DataFrame) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles for each measurement."""
    summaries, row_count = run_concurrently(
        lambda: TrainingStatistics.fit(samples_df).summaries, samples_df.count
    )
    quartiles = exact_quantiles(samples_df, summaries, QUARTILES)
    return create_local_df(
        samples_df.sparkSession,
        [
            (
                name,
                stats.samples,
                row_count - stats.samples,
                stats.mean,
                stats.std,
                stats.minimum,
                *quartiles[name],
                stats.maximum,
            )
            for name, stats in summaries.items()
        ],
        """measurement string, present bigint, missing bigint, mean double, std double, minimum double,
           q1 double, median double, q3 double, maximum double""",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column, with the total in a '*' row."""
    counts_df = df.agg(*[F.count_if(F.isnull(name)).alias(name) for name in df.columns])
    stack_args = [f"'{name}', {name}" for name in df.columns] + [
        f"'*', {' + '.join(df.columns)}"
    ]
    return counts_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, missing)"
    )


def class_balance(samples_df: DataFrame) -> DataFrame:
    """Return each crop's sample count, share and rank, and whether the classes are balanced."""
    counts_df = (
        samples_df.where("label IS NOT NULL")
        .groupBy(F.col("label").alias("crop"))
        .count()
    )
    return counts_df.selectExpr(
        "crop",
        "count AS samples",
        "count / sum(count) OVER () AS share",
        "row_number() OVER (ORDER BY count DESC, crop) AS place",
        "max(count) OVER () / min(count) OVER () AS imbalance_ratio",
    ).withColumn("well_balanced", F.col("imbalance_ratio") < MAX_BALANCED_RATIO)


def correlations(samples_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each measurement pair over rows with both values, ranked by magnitude."""
    pairs = list(combinations(MEASUREMENTS, 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    # The built-in ``corr`` fails on a constant column in ANSI mode.
    pearson_expr = "try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))) AS correlation"
    rank_window = Window.orderBy(F.abs("correlation").desc_nulls_last(), "pair")
    all_pairs_df = samples_df.sparkSession.range(
        len(pairs), numPartitions=1
    ).selectExpr("int(id)", "NULL", "NULL")
    return (
        samples_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .union(all_pairs_df)
        .groupBy("pair")
        .agg(F.expr("regr_count(a, b) AS samples"), F.expr(pearson_expr))
        .select(
            F.get(F.lit([a for a, _ in pairs]), "pair").alias("measurement_a"),
            F.get(F.lit([b for _, b in pairs]), "pair").alias("measurement_b"),
            "samples",
            "correlation",
            F.row_number().over(rank_window).alias("place"),
        )
    )


def explode_with_overall(crop_col: str) -> Column:
    """Explode each row into one for its crop, if present, and one for the overall group '*'."""
    return F.expr(f"explode(if({crop_col} != '*', array({crop_col}, '*'), array('*')))")


def _with_bounds(readings_df: DataFrame, bounds: Bounds) -> DataFrame:
    rows = [(name, low, high) for name, (low, high) in bounds.items()]
    bounds_df = create_local_df(
        readings_df.sparkSession, rows, "measurement string, low double, high double"
    )
    return readings_df.join(F.broadcast(bounds_df), "measurement")


def histograms(df: DataFrame, num_bins: int, *group_cols: str) -> DataFrame:
    """Count readings per measurement, group and non-empty bin. All groups share the same equal-width bins."""
    min_max_df = df.selectExpr(
        *[f"array(min({name}), max({name})) AS {name}" for name in MEASUREMENTS]
    )
    bin_expr = f"if(high = low, 0, least(int(floor({num_bins} * (reading - low) / (high - low))), {num_bins - 1})) AS bin"
    format_edge = f"low + ({{}}) * (high - low) / {num_bins} AS {{}}".format
    return (
        _with_bounds(unpivot_readings(df, *group_cols), min_max_df.first().asDict())
        .groupBy("measurement", "low", "high", *group_cols, F.expr(bin_expr))
        .count()
        .selectExpr(
            "measurement",
            *group_cols,
            "bin",
            format_edge("bin", "bin_start"),
            format_edge("bin + 1", "bin_end"),
            "count",
        )
    )


def find_out_of_bounds_readings(
    df: DataFrame, bounds: Bounds, *keep_cols: str
) -> DataFrame:
    """Return readings strictly outside their measurement's ``low`` and ``high`` bounds, using predicate pushdown."""
    out_of_bounds = [
        (F.col(name) < low) | (F.col(name) > high)
        for name, (low, high) in bounds.items()
    ]
    candidates_df = unpivot_readings(df.where(reduce(or_, out_of_bounds)), *keep_cols)
    return _with_bounds(candidates_df, bounds).where("reading < low OR reading > high")


def box_plot_fences(samples_df: DataFrame) -> DataFrame:
    """Compute the quartiles and box-plot fences of each measurement."""
    return describe(samples_df).selectExpr(
        "measurement",
        "q1",
        "median",
        "q3",
        f"q1 - {IQR_MULTIPLIER} * (q3 - q1) AS lower_fence",
        f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS upper_fence",
    )


def sketch_quartiles(samples_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles per crop and measurement with mergeable sketches (relative rank error ``1 / accuracy``)."""
    sketch_template = "struct(count({0}) AS samples, percentile_approx({0}, array{1}, {2}) AS q) AS {0}"
    wide_df = (
        samples_df.where("label IS NOT NULL")
        .groupBy(F.col("label").alias("crop"))
        .agg(
            *[
                F.expr(sketch_template.format(name, QUARTILES, accuracy))
                for name in MEASUREMENTS
            ]
        )
    )
    return (
        unpivot_measurement_structs(wide_df, "crop")
        .where("samples > 0")
        .selectExpr(
            "crop",
            "measurement",
            "samples",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
        )
    )


def with_training_coverage(
    sites_df: DataFrame, training_stats: TrainingStatistics
) -> DataFrame:
    """Add counts of ``in_range`` and ``typical`` measurements, a ``verdict``, and atypical ones as ``concerns``."""
    z_scores = {name: training_stats.z_score(name) for name in MEASUREMENTS}
    atypical_measurements = matching_values(
        (z > TYPICAL_Z_THRESHOLD, name) for name, z in z_scores.items()
    )
    verdict_rules = {
        "FAIL": f"in_range < {len(MEASUREMENTS)}",
        "PASS": f"typical >= {MIN_TYPICAL_MEASUREMENTS}",
    }
    return sites_df.withColumns(
        {
            "in_range": sum(
                F.when(training_stats.in_range(name), 1).otherwise(0)
                for name in MEASUREMENTS
            ),
            "typical": sum(
                F.when(z <= TYPICAL_Z_THRESHOLD, 1).otherwise(0)
                for z in z_scores.values()
            ),
        }
    ).withColumns(
        {
            "verdict": first_match(verdict_rules, "CAUTION"),
            "concerns": atypical_measurements,
        }
    )
