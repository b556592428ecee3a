"""DDL schema definitions for the input tables and logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tilth.functions.measurements import MEASUREMENTS

MEASUREMENTS_SCHEMA = ", ".join(f"{name} double" for name in MEASUREMENTS)
_PROBS_FIELD = "probs array<struct<crop string, prob double>>"

TABLE_SCHEMAS = {
    "soil_samples": f"sample_id bigint, {MEASUREMENTS_SCHEMA}, label string",
    "sample_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "sites": f"site_id bigint, site_name string, {MEASUREMENTS_SCHEMA}",
    "trial_scores": f"trial_id bigint, model string, {MEASUREMENTS_SCHEMA}, true_crop string, {_PROBS_FIELD}",
    "farm_requests": f"""
        request_id bigint, user_id string, requested_at timestamp_ntz, {MEASUREMENTS_SCHEMA},
        limits struct<max_budget double, max_labor int, irrigation boolean, max_wait int>, location string""",
    "request_scores": f"request_id bigint, {_PROBS_FIELD}",
    "interactions": f"""
        interaction_id string, user_id string, logged_at timestamp_ntz, {MEASUREMENTS_SCHEMA}, recommended_crop string,
        confidence double, method string, action string, crop_planted string, location string""",
    "crop_ratings": """
        user_id string, crop string, rating double, rating_type string, interaction_id string,
        rated_at timestamp_ntz""",
    "expert_feedback": f"""
        logged_at timestamp_ntz, user_location string, model_recommendation string, model_confidence double,
        expert_agreement string, expert_alternative string, expert_reason string,
        input_parameters struct<{MEASUREMENTS_SCHEMA}>""",
    "crop_resources": """
        crop string, seed_cost_usd int, fertilizer_cost_usd int, labor_days int, irrigation_needed boolean,
        harvest_months int, market_access string""",
    "crop_categories": "crop string, category string, economic_value string",
    "crop_profiles": """
        crop string, economic_value string, water_efficiency string, market_demand string,
        sustainability string, labor_intensity string, season string, typical_yield string,
        market_price string, description string""",
}

# Raw reactions submitted by clients, before an ID and timestamp are assigned.
NEW_REACTIONS_SCHEMA = f"""
    submission_key string, user_id string, {MEASUREMENTS_SCHEMA}, recommended_crop string, confidence double, method string,
    action string, crop_planted string, location string"""
RECEIPTS_SCHEMA = """
    submission string, user_id string, crop string, rating double, interaction_id string, rated_at timestamp_ntz,
    grade string, accepted boolean, total_ratings bigint, at_milestone boolean"""
# ``added`` flags ratings derived from an interaction rather than submitted by the farmer.
RATING_LOG_SCHEMA = f"{TABLE_SCHEMAS['crop_ratings']}, added boolean"
TRAINING_LOG_SCHEMA = """
    trained_at timestamp_ntz, model_type string, algorithm string, ratings bigint, rmse double,
    model_path string"""
ADVICE_LOG_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, recommended_crop string, confidence double,
    unusual boolean, adjusted_confidence double"""


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns in ``schema`` by name and cast them to their declared types."""
    fields = StructType.fromDDL(schema).fields
    return df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in fields]
    )
