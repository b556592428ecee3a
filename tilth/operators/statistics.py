"""Summary statistics for the measurements, and outlier checks for new readings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.measurements import MEASUREMENTS
from tilth.sources.manifest import new_version, get_version_dir
from tilth.sources.sinks import load_parameters, save_parameters

# Absolute z-scores against the training data: readings up to the first are typical, those above the second outliers.
TYPICAL_Z_THRESHOLD = 2.0
OUTLIER_Z_THRESHOLD = 2.5
# Confidence multiplier for requests with an outlier reading.
OUTLIER_DISCOUNT_FACTOR = 0.7


class MeasurementSummary(NamedTuple):
    """Statistics over one measurement's non-null values; ``std`` is the sample standard deviation."""

    samples: int
    mean: float | None
    minimum: float | None
    maximum: float | None
    std: float | None


def summarize(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate to one row per group with a ``MeasurementSummary`` struct per measurement. Supports streaming input."""
    expr_template = """struct(count({0}) AS samples, avg({0}) AS mean, min({0}) AS minimum, max({0}) AS maximum,
                        stddev_samp({0}) AS std) AS {0}"""
    return df.groupBy(*group_cols).agg(
        *[F.expr(expr_template.format(name)) for name in MEASUREMENTS]
    )


def unpivot_measurement_structs(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the measurement struct columns into one row per measurement and flatten their fields."""
    unpivoted = df.unpivot(list(id_cols), list(MEASUREMENTS), "measurement", "figures")
    return unpivoted.select(*id_cols, "measurement", "figures.*")


def unpivot_readings(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the measurement columns into ``measurement`` and ``reading``, dropping null readings."""
    return df.unpivot(
        list(id_cols), list(MEASUREMENTS), "measurement", "reading"
    ).where("reading IS NOT NULL")


@dataclass(frozen=True)
class TrainingStatistics:
    """Summary statistics of the training samples, used to detect out-of-distribution rows."""

    summaries: dict[str, MeasurementSummary]

    @classmethod
    def fit(cls, samples: DataFrame) -> TrainingStatistics:
        row = summarize(samples).first()
        return cls({name: MeasurementSummary(*row[name]) for name in MEASUREMENTS})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainingStatistics:
        params = load_parameters(spark, get_version_dir(spark, path))
        return cls(
            {name: MeasurementSummary(**stats) for name, stats in params.items()}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with new_version(spark, path) as version_dir:
            save_parameters(
                spark,
                version_dir,
                {name: summary._asdict() for name, summary in self.summaries.items()},
            )

    def z_score(self, name: str) -> Column:
        """Return a measurement's absolute z-score: 0 if the samples have no variance, null for null input."""
        summary = self.summaries[name]
        if not summary.std:
            return F.when(F.col(name).isNotNull(), 0.0)
        return F.abs(F.col(name) - summary.mean) / summary.std

    def typical_range(self, name: str) -> tuple[float | None, float | None]:
        """Return the bounds for typical readings, or ``(None, None)`` if the standard deviation is undefined."""
        summary = self.summaries[name]
        if summary.std is None:
            return None, None
        return (
            summary.mean - TYPICAL_Z_THRESHOLD * summary.std,
            summary.mean + TYPICAL_Z_THRESHOLD * summary.std,
        )

    def in_range(self, name: str) -> Column:
        """Return whether a measurement is between the training minimum and maximum, inclusive."""
        return F.col(name).between(
            self.summaries[name].minimum, self.summaries[name].maximum
        )

    def is_unusual(self) -> Column:
        """Return whether any measurement's z-score exceeds the outlier threshold; never null."""
        return (
            F.greatest(F.lit(0.0), *map(self.z_score, MEASUREMENTS))
            > OUTLIER_Z_THRESHOLD
        )
