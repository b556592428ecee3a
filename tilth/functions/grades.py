"""Bucket numeric values into labelled categories. The first matching condition applies; nulls match none."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Confidence categories as (exclusive lower bound, inclusive upper bound), in percent.
CONFIDENCE_CATEGORIES = {
    "Very Low (<50%)": (0, 50),
    "Low (50-70%)": (50, 70),
    "Medium (70-85%)": (70, 85),
    "High (85-95%)": (85, 95),
    "Very High (>95%)": (95, 100),
}


def first_match(conditions: Mapping[str, str], otherwise: str | None = None) -> Column:
    """Build a CASE expression that returns the first label whose SQL condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return F.expr(
        f"CASE {branches} END"
        if otherwise is None
        else f"CASE {branches} ELSE '{otherwise}' END"
    )


def bucket_by_upper_bound(
    value: str, upper_bounds: Mapping[str, float], otherwise: str
) -> Column:
    """Return the first label whose upper bound is strictly greater than the SQL expression ``value``."""
    return first_match(
        {label: f"{value} < {bound}" for label, bound in upper_bounds.items()},
        otherwise,
    )


def confidence_category(confidence: str, otherwise: str | None = None) -> Column:
    """Return the category for a confidence percentage."""
    ranges = CONFIDENCE_CATEGORIES.items()
    return first_match(
        {
            label: f"{confidence} > {low} AND {confidence} <= {high}"
            for label, (low, high) in ranges
        },
        otherwise,
    )


def nutrient_grade(
    mean: str, low: str = "Low", medium: str = "Medium", high: str = "High"
) -> Column:
    """Grade a crop's nutrient requirement from its mean nutrient level."""
    return bucket_by_upper_bound(mean, {low: 40, medium: 80}, high)


def climate_type(
    temperature: str, rainfall: str, warm_wet_label: str = "Warm & Wet (Tropical)"
) -> Column:
    """Classify mean temperature and rainfall into one of four climate types."""
    quadrants = {
        "Cool & Dry": f"{temperature} < 20 AND {rainfall} < 100",
        "Cool & Wet": f"{temperature} < 20 AND {rainfall} >= 100",
        "Warm & Dry": f"{temperature} >= 20 AND {rainfall} < 100",
    }
    return first_match(quadrants, warm_wet_label)


def water_requirement(rainfall: str) -> Column:
    """Grade a crop's water requirement from its mean rainfall."""
    upper_bounds = {
        "Very Low (Drought Tolerant)": 60,
        "Low to Moderate": 120,
        "Moderate to High": 180,
    }
    return bucket_by_upper_bound(rainfall, upper_bounds, "Very High (Water Intensive)")


def deviation_pct_sql(reading: str, ideal: str) -> str:
    """Return SQL for a reading's absolute percentage deviation from the ideal, or 0 if the ideal is not positive."""
    return f"if({ideal} <= 0, 0, try_divide(100 * abs({reading} - {ideal}), {ideal}))"


def fit(reading: str, ideal: str) -> Column:
    """Grade a reading by its deviation from the crop's ideal value; null if the ideal is null."""
    grade = bucket_by_upper_bound(
        f"round({deviation_pct_sql(reading, ideal)}, 9)",
        {"optimal": 15, "acceptable": 30},
        "suboptimal",
    )
    return F.when(F.expr(f"{ideal} IS NOT NULL"), grade)


def silhouette_grade(silhouette: str) -> Column:
    """Grade cluster quality by silhouette score (higher is better)."""
    lower_bounds = {"EXCELLENT": 0.5, "GOOD": 0.3, "FAIR": 0.2}
    return first_match(
        {label: f"{silhouette} > {bound}" for label, bound in lower_bounds.items()},
        "POOR",
    )


def separation_grade(davies_bouldin: str) -> Column:
    """Grade cluster separation by Davies-Bouldin score (lower is better)."""
    grade = bucket_by_upper_bound(davies_bouldin, {"EXCELLENT": 1, "GOOD": 1.5}, "FAIR")
    return F.when(F.col(davies_bouldin).isNotNull(), grade)


def cluster_type(nitrogen: str, rainfall: str) -> Column:
    """Label a crop cluster with its agronomic type."""
    types = {
        "Nitrogen-Fixing Legumes": f"{nitrogen} < 50",
        "Water-Intensive Tropicals": f"{rainfall} > 150",
        "Drought-Tolerant": f"{rainfall} < 80",
        "Heavy Feeders": f"{nitrogen} > 80",
    }
    return first_match(types, "Balanced/Versatile")


def cluster_insight(nitrogen: str, rainfall: str) -> Column:
    """Return the trait of a crop cluster that is most relevant to planning."""
    traits = {
        "low_nitrogen": f"{nitrogen} < 50",
        "high_water": f"{rainfall} > 200",
        "drought_tolerant": f"{rainfall} < 80",
        "heavy_feeder": f"{nitrogen} > 80",
    }
    return first_match(traits, "balanced")


def cluster_advice(insight: str) -> Column:
    """Return the planning advice for a trait from ``cluster_insight``."""
    advice = {
        "low_nitrogen": "Sow these before hungry crops; they need little fertiliser and spare the soil.",
        "high_water": "Keep these for wet seasons or irrigated land.",
        "drought_tolerant": "Choose these where rain is scarce or uncertain.",
        "heavy_feeder": "Budget for nitrogen, or sow these after pulses.",
    }
    return first_match(
        {text: f"{insight} = '{trait}'" for trait, text in advice.items()},
        "These fit most rotations.",
    )
