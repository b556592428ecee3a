"""The seven soil and climate measurements that every table shares."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Soil nitrogen, phosphorus and potassium (kg/ha), temperature (°C), humidity (%), soil pH and rainfall (mm).
MEASUREMENTS = ("n", "p", "k", "temperature", "humidity", "ph", "rainfall")

# Measurement names shown in reports.
DISPLAY_NAMES = {
    "n": "Nitrogen",
    "p": "Phosphorus",
    "k": "Potassium",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "ph": "pH",
    "rainfall": "Rainfall",
}

# Inclusive (min, max) ranges accepted by the request form.
ACCEPTED_RANGES = {
    "n": (0.0, 140.0),
    "p": (5.0, 145.0),
    "k": (5.0, 205.0),
    "temperature": (8.0, 44.0),
    "humidity": (14.0, 100.0),
    "ph": (3.5, 9.9),
    "rainfall": (20.0, 300.0),
}


def has_all_measurements() -> Column:
    """Return whether all seven measurements are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASUREMENTS))


def lookup_by_measurement(values: Mapping[str, Any]) -> Column:
    """Look up the row's ``measurement`` in ``values``, returning null if there is no match."""
    measurement = F.col("measurement")
    return F.coalesce(
        *[F.when(measurement == name, value) for name, value in values.items()]
    )
