"""Build the full, human-readable advice sheet for each request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions import wording
from tilth.functions.measurements import MEASUREMENTS
from tilth.functions.rules import (
    PLAUSIBILITY_RULES,
    WARNING_RULES,
    matching_scenarios,
    matching_values,
)
from tilth.operators.advice import select_feasible_crop
from tilth.operators.bounded import broadcast_if_small
from tilth.operators.requirements import crop_means
from tilth.operators.statistics import (
    OUTLIER_DISCOUNT_FACTOR,
    OUTLIER_Z_THRESHOLD,
    TrainingStatistics,
)

NUM_ALTERNATIVES = 2
# Maps each array column of a sheet to its section heading in the rendered text.
SECTION_TITLES = {
    "alternatives": "Also worth considering",
    "explanations": "How your field compares",
    "ruled_out": "Ruled out",
    "warnings": "Warnings",
    "climate_advice": "Climate",
    "cost_plan": "Costs",
    "crop_facts": "About the crop",
}


def _warnings_column(training_stats: TrainingStatistics) -> Column:
    outlier_rules = []
    for name, summary in training_stats.summaries.items():
        if summary.std:
            low, high = training_stats.typical_range(name)
            sentence = wording.outlier_sentence(
                name, max(low, summary.minimum), min(high, summary.maximum)
            )
            outlier_rules.append(
                (training_stats.z_score(name) > OUTLIER_Z_THRESHOLD, sentence)
            )
    return matching_values(
        [*PLAUSIBILITY_RULES.values(), *WARNING_RULES.values(), *outlier_rules]
    )


def _format_crop_facts(profiles: DataFrame) -> DataFrame:
    grade_cols = (
        "economic_value",
        "market_demand",
        "water_efficiency",
        "sustainability",
        "labor_intensity",
    )
    facts = F.array(
        "description",
        F.format_string(
            "Season: %s. Typical yield: %s. Price: %s.",
            "season",
            "typical_yield",
            "market_price",
        ),
        F.format_string(
            "Value: %s. Demand: %s. Water efficiency: %s. Sustainability: %s. Labour: %s.",
            *grade_cols,
        ),
    )
    return profiles.select("crop", facts.alias("facts"))


def _render_sheet() -> Column:
    sections = [
        F.when(F.size(name) > 0, F.concat_ws("\n- ", F.lit(f"{heading}:"), name))
        for name, heading in SECTION_TITLES.items()
    ]
    intro = F.concat_ws(" ", "summary", wording.confidence_sentence())
    return F.concat_ws("\n\n", intro, *sections, "regional_caveat")


def build_advice_sheets(
    requests: DataFrame, samples: DataFrame, resources: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per request, ranked or not, with a column per advice section and the full text as ``sheet``."""
    training_stats = TrainingStatistics.fit(samples)
    ideals = crop_means(samples).select("crop", F.struct(*MEASUREMENTS).alias("ideal"))
    crop_lookup = ideals.join(resources, "crop", "full").join(
        _format_crop_facts(profiles), "crop", "full"
    )
    recommendations = (
        requests.withColumn("unusual", training_stats.is_unusual())
        .join(
            select_feasible_crop(requests, resources, NUM_ALTERNATIVES).drop("user_id"),
            "request_id",
        )
        .join(
            broadcast_if_small(crop_lookup),
            F.col("recommended_crop") == F.col("crop"),
            "left",
        )
    )
    discount_sql = f"if(unusual, {OUTLIER_DISCOUNT_FACTOR}, 1)"
    alternative_sql = (
        f"format_string('%s (%.1f%%)', it.crop, it.confidence * {discount_sql})"
    )
    return recommendations.select(
        "request_id",
        "user_id",
        "recommended_crop",
        F.expr(f"confidence * {discount_sql} AS confidence"),
        "method",
        "unusual",
        wording.recommendation_sentence().alias("summary"),
        F.expr(f"transform(runners_up, it -> {alternative_sql}) AS alternatives"),
        wording.fit_sentences().alias("explanations"),
        wording.exclusion_sentences().alias("ruled_out"),
        _warnings_column(training_stats).alias("warnings"),
        wording.scenario_sentences(matching_scenarios("ranking.crop")).alias(
            "climate_advice"
        ),
        wording.cost_sentences().alias("cost_plan"),
        F.expr("coalesce(facts, array()) AS crop_facts"),
        wording.regional_caveat().alias("regional_caveat"),
    ).withColumn("sheet", _render_sheet())
