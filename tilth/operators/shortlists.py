"""Predefined crop shortlist queries over the ``crop_requirements`` view."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Shortlist(NamedTuple):
    """A query that filters crops on ``condition``, sorts ascending by ``order`` and reports ``measurement`` stats."""

    measurement: str
    condition: str
    order: str
    length: int | None = None


SHORTLISTS = {
    "low_nitrogen": Shortlist("n", "n_avg < 50", "n_avg"),
    "high_nitrogen": Shortlist("n", "n_avg > 80", "-n_avg"),
    "balanced_npk": Shortlist(
        "n",
        "n_avg BETWEEN 40 AND 80 AND p_avg BETWEEN 40 AND 80 AND k_avg BETWEEN 40 AND 80",
        "0",
    ),
    "top_phosphorus": Shortlist("p", "p_avg IS NOT NULL", "-p_avg", 5),
    "top_potassium": Shortlist("k", "k_avg IS NOT NULL", "-k_avg", 5),
    "heat_tolerant": Shortlist("temp", "temp_avg > 30", "-temp_avg"),
    "cool_climate": Shortlist("temp", "temp_avg < 20", "temp_avg"),
    "high_rainfall": Shortlist("rainfall", "rainfall_avg > 200", "-rainfall_avg"),
    "drought_tolerant": Shortlist("rainfall", "rainfall_avg < 80", "rainfall_avg"),
    "acidic_soil": Shortlist("ph", "ph_avg < 6", "ph_avg"),
    "alkaline_soil": Shortlist("ph", "ph_avg > 7.5", "-ph_avg"),
    "ph_flexible": Shortlist("ph", "ph_max - ph_min > 2", "ph_min - ph_max"),
}

# Maps each view available to analysts to its crop name column.
CROP_COLUMN_BY_VIEW = {"crops": "label", "crop_requirements": "crop"}


def register_views(samples: DataFrame, requirements: DataFrame) -> None:
    """Register the samples and requirements as the temp views ``crops`` and ``crop_requirements``."""
    samples.createOrReplaceTempView("crops")
    requirements.createOrReplaceTempView("crop_requirements")


def _build_candidate_struct(name: str) -> str:
    if name not in SHORTLISTS:
        raise ValueError(
            f"Unknown shortlist {name!r}; choose from {sorted(SHORTLISTS)}."
        )
    measurement, condition, sort_expr, limit = SHORTLISTS[name]
    return f"""struct(
        '{name}' AS shortlist, {condition} AS qualifies, double({sort_expr}) AS sort_key,
        int({limit or "NULL"}) AS length,
        {measurement}_avg AS mean, {measurement}_min AS minimum, {measurement}_max AS maximum)"""


def run_shortlists(spark: SparkSession, *names: str) -> DataFrame:
    """Run the named shortlist queries (all by default) in a single scan of ``crop_requirements``."""
    return spark.sql(f"""
        WITH candidates AS (
            SELECT crop, inline(array({", ".join(map(_build_candidate_struct, names or SHORTLISTS))}))
            FROM crop_requirements
        ), placed AS (
            SELECT *, row_number() OVER (PARTITION BY shortlist ORDER BY sort_key, crop) AS place
            FROM candidates WHERE qualifies
        )
        SELECT shortlist, crop, place, mean, minimum, maximum
        FROM placed WHERE length IS NULL OR place <= length
    """)
