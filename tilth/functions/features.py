"""Agronomic features derived from the seven measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _nutrient_level_sql(nutrient: str, upper_bound: int) -> str:
    return f"""CASE WHEN {nutrient} <= 0 THEN NULL WHEN {nutrient} <= 40 THEN 'low'
                    WHEN {nutrient} <= 80 THEN 'medium' WHEN {nutrient} <= {upper_bound} THEN 'high' END"""


# The 23 training features. A null input or a zero divisor gives null; flags are never null.
FEATURES = {
    "npk_ratio": "try_divide(n, p + k + 1)",
    "np_ratio": "try_divide(n, p + 1)",
    "nk_ratio": "try_divide(n, k + 1)",
    "pk_ratio": "try_divide(p, k + 1)",
    "nutrient_sum": "n + p + k",
    "nutrient_balance": "sqrt(((n - p) * (n - p) + (n - k) * (n - k) + (p - k) * (p - k)) / 6)",
    "nutrient_dominance": "try_divide(greatest(n, p, k), n + p + k + 1)",
    "temp_humidity_index": "temperature * humidity / 100",
    "heat_stress_index": "temperature * (100 - humidity) / 100",
    "water_stress_index": "try_divide(rainfall, temperature)",
    "moisture_availability": "rainfall * humidity / 100",
    "evapotranspiration": "temperature * (100 - humidity) / if(rainfall = 0, 1, rainfall)",
    "ph_deviation_neutral": "abs(ph - 7)",
    "acidic_soil": "if(ph < 6.5, 1, 0)",
    "alkaline_soil": "if(ph > 7.5, 1, 0)",
    "climate_zone": """CASE WHEN temperature > 30 THEN 'tropical' WHEN temperature < 15 THEN 'cool'
                            ELSE 'temperate' END""",
    "rainfall_category": """CASE WHEN rainfall < 80 THEN 'low' WHEN rainfall > 200 THEN 'high'
                                 ELSE 'moderate' END""",
    "n_category": _nutrient_level_sql("n", 150),
    "p_category": _nutrient_level_sql("p", 150),
    "k_category": _nutrient_level_sql("k", 210),
    "tropical_suitability": "if(temperature > 25 AND rainfall > 150 AND humidity > 70, 1, 0)",
    "temperate_suitability": "if(temperature BETWEEN 15 AND 25 AND rainfall BETWEEN 80 AND 180, 1, 0)",
    "arid_suitability": "if(rainfall < 80 AND temperature > 20, 1, 0)",
}
CATEGORICAL_FEATURES = (
    "climate_zone",
    "rainfall_category",
    "n_category",
    "p_category",
    "k_category",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Serving features in a fixed order: nutrient ratios and nutrient band indicators.
SERVING_FEATURES = {
    "np_ratio": "try_divide(n, p + 1e-6)",
    "nk_ratio": "try_divide(n, k + 1e-6)",
    "npk_mean": "(n + p + k) / 3",
    "n_low": "if(n >= 0 AND n <= 50, 1, 0)",
    "n_medium": "if(n > 50 AND n <= 100, 1, 0)",
    "n_high": "if(n > 100 AND n <= 150, 1, 0)",
    "k_low": "if(k >= 0 AND k <= 50, 1, 0)",
    "k_medium": "if(k > 50 AND k <= 100, 1, 0)",
    "k_high": "if(k > 100 AND k <= 200, 1, 0)",
}


def feature_columns() -> dict[str, Column]:
    """Return the training features as a mapping for ``DataFrame.withColumns``."""
    return {name: F.expr(formula) for name, formula in FEATURES.items()}


def serving_columns() -> list[Column]:
    """Return the serving features in their fixed order."""
    return [
        F.expr(f"{formula} AS {name}") for name, formula in SERVING_FEATURES.items()
    ]


def climate_shift_columns(warming: float, rainfall_change: float) -> dict[str, Column]:
    """Return temperature and rainfall shifted by the given amounts, with negative rainfall clamped to 0."""
    rainfall = F.col("rainfall") + rainfall_change
    return {
        "temperature": F.col("temperature") + warming,
        "rainfall": F.when(rainfall < 0, 0.0).otherwise(rainfall),
    }
