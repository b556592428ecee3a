"""Farmer-facing message expressions. Each function's docstring names the input columns it formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.grades import deviation_pct_sql, fit
from tilth.functions.measurements import DISPLAY_NAMES
from tilth.functions.resources import EXCLUSION_RULES, INVESTMENT_FLAGS, TOTAL_COST_SQL
from tilth.functions.rules import (
    in_validated_region,
    normalized_location,
    matching_values,
)

# Recommendations at or below this confidence (in percent) include a warning.
LOW_CONFIDENCE_THRESHOLD = 50

# Explanation templates, keyed by recommendation method.
_REASON_TEMPLATES = {
    "svm_only": "Of all crops, %s suits your soil and climate best.",
    "hybrid": "Your soil and climate suit %s, and farmers like you rate it highly.",
    "constrained": "Of the crops within your means, %s suits your soil and climate best.",
}


def recommendation_sentence() -> Column:
    """Explain why ``method`` selected ``recommended_crop``, or why no crop was recommended."""
    sentence = F.when(
        F.col("method") == "error",
        "This request could not be scored; please send it again.",
    )
    sentence = sentence.when(
        F.isnull("recommended_crop"), "None of the best crops is within your means."
    )
    for method, template in _REASON_TEMPLATES.items():
        sentence = sentence.when(
            F.col("method") == method, F.format_string(template, "recommended_crop")
        )
    return sentence


def personalized_sentence() -> Column:
    """Explain the recommendation, appending ``match_pct`` when collaborative filtering was applied."""
    match = F.when(
        F.isnotnull("match_pct"),
        F.format_string("It matches your taste to %.1f%%.", "match_pct"),
    )
    return F.concat_ws(" ", recommendation_sentence(), match)


def confidence_sentence() -> Column:
    """Format ``confidence``, with a warning if it is low. Returns null if there is no recommendation."""
    warning = F.when(
        F.col("confidence") <= LOW_CONFIDENCE_THRESHOLD,
        "That is a weak match, so ask an adviser first.",
    )
    sentence = F.concat_ws(
        " ", F.format_string("Confidence: %.1f%%.", "confidence"), warning
    )
    return F.when(F.expr("method != 'error' AND confidence IS NOT NULL"), sentence)


def exclusion_sentences() -> Column:
    """Explain why each crop in ``excluded`` was filtered out."""
    templates = ", ".join(
        f"'{code}', '{rule.message}'" for code, rule in EXCLUSION_RULES.items()
    )
    reasons_sql = (
        f"array_join(transform(it.reasons, code -> map({templates})[code]), '; ')"
    )
    message_sql = f"format_string({reasons_sql}, it.needs[0], it.needs[1], it.needs[2])"
    return F.expr(
        f"transform(excluded, it -> concat('Not ', it.crop, ': ', {message_sql}, '.'))"
    )


def fit_sentences() -> Column:
    """Describe how each measurement compares with the corresponding field of the ``ideal`` struct."""

    def build_case(name: str, display_name: str) -> tuple[str, Column]:
        ideal = f"ideal.{name}"
        template = f"{display_name} of %.1f is %s: %.0f%% from the crop's usual %.1f."
        sentence = F.format_string(
            template,
            name,
            fit(name, ideal),
            F.expr(deviation_pct_sql(name, ideal)),
            ideal,
        )
        return f"{name} IS NOT NULL AND {ideal} IS NOT NULL", sentence

    return matching_values(
        build_case(name, display_name) for name, display_name in DISPLAY_NAMES.items()
    )


def outlier_sentence(name: str, low: float, high: float) -> Column:
    """Warn that a measurement is an outlier relative to the typical range ``low`` to ``high``."""
    range_text = f"most fields on record have {low:.1f} to {high:.1f}"
    return F.format_string(
        f"{DISPLAY_NAMES[name]} of %.1f is unusual ({range_text}), so this advice is less certain.",
        name,
    )


def scenario_sentences(scenarios: Column) -> Column:
    """Format the advice for each climate scenario, listing any alternative crops."""

    def format_advice(scenario: Column) -> Column:
        crops = F.format_string(
            "Crops to consider: %s.", F.array_join(scenario.alternatives, ", ")
        )
        return F.concat_ws(
            " ", scenario.advice, F.when(F.size(scenario.alternatives) > 0, crops)
        )

    return F.transform(scenarios, format_advice)


def cost_sentences() -> Column:
    """Describe the crop's resource requirements from the crop_resources columns; empty if they are null."""
    cost_template = "Expect $%d for seed and fertiliser, %d days of work and %d months until harvest."
    has_resource_data = F.isnotnull("market_access")
    cases = (
        (
            has_resource_data,
            F.format_string(
                cost_template, F.expr(TOTAL_COST_SQL), "labor_days", "harvest_months"
            ),
        ),
        ("irrigation_needed", "The crop needs irrigation."),
        (
            has_resource_data,
            F.format_string("Market access is %s.", F.lower("market_access")),
        ),
        (
            INVESTMENT_FLAGS["high_cost"],
            "This is a large outlay: start small or seek credit.",
        ),
        (
            INVESTMENT_FLAGS["long_term"],
            "The wait is long: a quick intercrop brings in cash.",
        ),
    )
    return matching_values(cases)


def regional_caveat() -> Column:
    """State whether the recommendation has been validated for the request's ``location``."""
    return (
        F.when(
            normalized_location().isNull(),
            "No location was given, so have this advice checked locally.",
        )
        .when(
            in_validated_region(normalized_location()),
            "This advice has been validated in your region.",
        )
        .otherwise(
            "This advice has not been validated in your region; try it on a small plot first."
        )
    )
