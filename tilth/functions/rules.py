"""Agronomic rules defined as SQL conditions on the measurements. A null measurement matches no condition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.measurements import lookup_by_measurement


class Rule(NamedTuple):
    condition: str
    message: str


class Scenario(NamedTuple):
    condition: str
    alert_level: str
    candidates: tuple[str, ...]
    advice: str


# Warnings for extreme growing conditions.
WARNING_RULES = {
    "high_n": Rule(
        "n > 120", "Nitrogen is very high: cut back fertiliser or grow a heavy feeder."
    ),
    "high_p": Rule(
        "p > 120", "Phosphorus is very high: leave out phosphate this season."
    ),
    "high_k": Rule(
        "k > 180", "Potassium is very high and can crowd out other nutrients."
    ),
    "low_n": Rule(
        "n < 20", "Nitrogen is very low: work in manure or a nitrogen fertiliser."
    ),
    "low_p": Rule("p < 10", "Phosphorus is very low: add phosphate ahead of sowing."),
    "low_k": Rule("k < 10", "Potassium is very low: add potash."),
    "heat": Rule("temperature > 40", "The heat is extreme: plan for shade and mulch."),
    "cold": Rule(
        "temperature < 10", "Frost is possible: sow later or cover the seedlings."
    ),
    "drought": Rule(
        "rainfall < 50", "Rain is very scarce: the crop will depend on irrigation."
    ),
    "flood": Rule("rainfall > 250", "Rain is very heavy: the field must drain well."),
    "acidic": Rule("ph < 5", "The soil is strongly acidic: lime will raise its pH."),
    "alkaline": Rule(
        "ph > 8", "The soil is strongly alkaline: sulphur or compost will lower its pH."
    ),
}

# Values that are more likely to be data entry or unit errors than real conditions.
PLAUSIBILITY_RULES = {
    "nutrients": Rule(
        "n > 150 OR k > 200", "The nutrient readings look too high; please check them."
    ),
    "ph": Rule("ph < 3.5 OR ph > 9.5", "The pH reading looks wrong; please check it."),
    "temperature": Rule(
        "temperature < 5 OR temperature > 45",
        "The temperature looks wrong; is it in °C?",
    ),
    "rainfall": Rule(
        "rainfall < 10 OR rainfall > 300",
        "The rainfall looks wrong; is it in millimetres?",
    ),
}

# Climate scenarios and their candidate crops.
SCENARIOS = {
    "drought": Scenario(
        "rainfall < 60",
        "warning",
        ("chickpea", "mothbeans", "pigeonpeas", "groundnuts"),
        "Drought: sow early, space plants widely and prefer quick varieties.",
    ),
    "flood": Scenario(
        "rainfall > 250",
        "warning",
        ("rice", "jute", "coconut"),
        "Flooding: dig drains, raise the beds and look out for fungi.",
    ),
    "heat": Scenario(
        "temperature > 35",
        "error",
        (),
        "Heat stress: water more often, outside midday.",
    ),
    "cold": Scenario(
        "temperature < 15",
        "info",
        ("apple", "grapes", "lentil"),
        "Cool climate: wait for the soil to warm and choose hardy varieties.",
    ),
    "arid": Scenario(
        "rainfall < 80 AND humidity < 50",
        "info",
        (),
        "Arid climate: store rainwater and irrigate by drip.",
    ),
    "tropical": Scenario(
        "rainfall > 200 AND temperature > 25 AND humidity > 70",
        "success",
        ("rice", "banana", "coconut", "papaya"),
        "Tropical climate: perennial high-value crops thrive if the field drains.",
    ),
}

# Normal range of each measurement, independent of crop. No range is defined for humidity.
NORMAL_BANDS = {
    "n": (40, 100),
    "p": (40, 100),
    "k": (40, 100),
    "temperature": (18, 35),
    "ph": (5.5, 8),
    "rainfall": (50, 150),
}

# Lowercase names of the regions where the recommendations have been validated.
VALIDATED_REGIONS = ("global dataset", "india", "bangladesh")


def matching_values(cases: Iterable[tuple[Column | str, Column | str]]) -> Column:
    """Given (condition, value) pairs, return an array of the values whose condition is true."""
    arrays = [
        F.when(
            F.expr(condition) if isinstance(condition, str) else condition,
            F.array(F.lit(value)),
        )
        for condition, value in cases
    ]
    empty_array = F.array()
    return F.concat(*(array.otherwise(empty_array) for array in arrays))


def matching_rule_codes(rules: Mapping[str, Rule]) -> Column:
    """Return the codes of the rules that the row matches, in definition order."""
    return matching_values((rule.condition, code) for code, rule in rules.items())


def matching_scenarios(ranked_crops: str, max_alternatives: int = 3) -> Column:
    """Return the scenarios that the row matches, each with its top candidates from the ``ranked_crops`` array."""

    def to_struct(name: str, scenario: Scenario) -> Column:
        candidates = ", ".join(f"'{crop}'" for crop in scenario.candidates)
        ranked_candidates = (
            f"array_intersect(coalesce({ranked_crops}, array()), array({candidates}))"
        )
        return F.struct(
            F.lit(name).alias("scenario"),
            F.lit(scenario.alert_level).alias("alert_level"),
            F.expr(
                f"slice({ranked_candidates}, 1, {max_alternatives}) AS alternatives"
            ),
            F.lit(scenario.advice).alias("advice"),
        )

    return matching_values(
        (scenario.condition, to_struct(name, scenario))
        for name, scenario in SCENARIOS.items()
    )


def reading_band() -> Column:
    """Classify ``reading`` as 'low', 'normal' or 'high' for the row's ``measurement``."""
    sql_template = "CASE WHEN reading < {} THEN 'low' WHEN reading > {} THEN 'high' ELSE 'normal' END"
    return lookup_by_measurement(
        {
            name: F.expr(sql_template.format(*bounds))
            for name, bounds in NORMAL_BANDS.items()
        }
    )


def normalized_location() -> Column:
    """Trim and lowercase ``location``, returning null if it is blank."""
    return F.expr("nullif(lower(trim(location)), '')")


def in_validated_region(location: Column) -> Column:
    """Return whether a lowercase location contains the name of a validated region."""
    return location.rlike("|".join(VALIDATED_REGIONS))
