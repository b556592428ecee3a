"""DuckDB reference queries for the advice jobs."""

from tilth.plans.common_sql import (
    CROP_STATISTICS_CTE,
    ESTIMATED_RATINGS_CTE,
    INTERACTIONS_CTE,
    UNPIVOT_MEASUREMENTS_SQL,
    OVERALL_STATISTICS_CTE,
    RANKED_CROPS_CTE,
    REQUESTS_CTE,
)
from tilth.plans.feedback_sql import MERGED_RATING_LOG

_CROP_OPTIONS_CTE = f"""{REQUESTS_CTE}, {RANKED_CROPS_CTE},
options AS (
    SELECT request_id, crop, place, 100 * prob AS confidence,
           if(seed_cost_usd + fertilizer_cost_usd > limits.max_budget, ['cost'], [])
           || if(labor_days > limits.max_labor, ['labor'], [])
           || if(irrigation_needed AND NOT limits.irrigation, ['irrigation'], [])
           || if(harvest_months > limits.max_wait, ['wait'], []) AS reasons
    FROM ranked JOIN requests USING (request_id) LEFT JOIN crop_resources USING (crop) WHERE place <= 10
)"""

HYBRID_RECOMMENDATIONS = f"""
WITH {_CROP_OPTIONS_CTE}, {ESTIMATED_RATINGS_CTE},
choices AS (
    SELECT request_id, min_by(crop, place) FILTER (reasons = []) AS crop,
           min_by(confidence, place) FILTER (reasons = []) AS plain
    FROM options GROUP BY request_id
),
decided AS (
    SELECT request_id, crop, plain, round(rating, 9) AS r,
           CASE WHEN choices.request_id IS NULL THEN 'error' WHEN limits IS NOT NULL THEN 'constrained'
                WHEN r > 3.4 AND user_id IN (SELECT user_id FROM interactions) THEN 'hybrid'
                ELSE 'svm_only' END AS method
    FROM requests LEFT JOIN choices USING (request_id) LEFT JOIN known_ratings USING (user_id, crop)
)
SELECT request_id, if(method = 'error', 'Unknown', crop) AS recommended_crop,
       CASE method WHEN 'error' THEN 0 WHEN 'hybrid' THEN least(plain * (1 + (r - 3.4) / 8), 100)
                   ELSE plain END AS confidence,
       method
FROM decided
"""


def _build_feedback_effect_sql(rating_log: str) -> str:
    return f"""(
    WITH crop_ratings AS (FROM {rating_log} WHERE (SELECT count(*) FROM {rating_log}) >= 20), {ESTIMATED_RATINGS_CTE}
    SELECT request_id, rating, coalesce(basis, 'none') AS basis,
           CASE WHEN limited THEN 'constrained'
                WHEN round(rating, 9) > 3.4 AND known THEN 'hybrid'
                ELSE 'svm_only' END AS method,
           if(method = 'hybrid', least(plain * (1 + (round(rating, 9) - 3.4) / 8), 100), plain) AS confidence
    FROM choices LEFT JOIN known_ratings USING (user_id, crop)
    LEFT JOIN (SELECT DISTINCT user_id, true AS known FROM interactions) USING (user_id)
)"""


ADVICE_BEFORE_AND_AFTER_FEEDBACK = f"""
WITH {_CROP_OPTIONS_CTE}, given_log AS (FROM crop_ratings), merged_log AS ({MERGED_RATING_LOG}),
choices AS (
    SELECT request_id, user_id, limits IS NOT NULL AS limited, min_by(crop, place) AS crop,
           min_by(crop, place) FILTER (reasons = []) AS recommended_crop,
           min_by(confidence, place) FILTER (reasons = []) AS plain
    FROM options JOIN requests USING (request_id) GROUP BY ALL
)
SELECT request_id, user_id, crop AS top_crop, old.rating AS rating_before, old.basis AS basis_before,
       new.rating AS rating_after, new.basis AS basis_after, recommended_crop, old.method AS method_before,
       old.confidence AS confidence_before, new.method AS method_after, new.confidence AS confidence_after
FROM choices JOIN {_build_feedback_effect_sql("given_log")} old USING (request_id)
JOIN {_build_feedback_effect_sql("merged_log")} new USING (request_id)
"""

BLENDED_RANKING = f"""
WITH {REQUESTS_CTE}, {RANKED_CROPS_CTE}, {INTERACTIONS_CTE}, {ESTIMATED_RATINGS_CTE},
scored AS (
    SELECT request_id, crop, if(times >= 3, 'hybrid', 'svm_only') AS method,
           if(times >= 3, 0.6 * prob + 0.4 * (coalesce(rating, 3) - 1) / 4, prob) AS score
    FROM ranked JOIN requests USING (request_id)
    LEFT JOIN (SELECT user_id, count(*) AS times FROM visits GROUP BY user_id) USING (user_id)
    LEFT JOIN known_ratings USING (user_id, crop)
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, crop))::INT AS place,
       crop, score, method
FROM scored QUALIFY place <= 3
"""

TOP_CROP_COSTS = f"""
WITH {RANKED_CROPS_CTE}
SELECT request_id, place, crop, 100 * prob AS confidence, seed_cost_usd + fertilizer_cost_usd AS total_cost_usd,
       labor_days, harvest_months, irrigation_needed, market_access, total_cost_usd > 150 AS high_cost,
       harvest_months > 6 AS long_term, high_cost OR harvest_months > 12 AS resource_intensive
FROM ranked LEFT JOIN crop_resources USING (crop) WHERE place <= 3
"""

EXCLUDED_CROPS = f"""
WITH {_CROP_OPTIONS_CTE}
SELECT *, bool_and(reasons <> []) OVER (PARTITION BY request_id) AS nothing_feasible
FROM options QUALIFY place <= 5 AND reasons <> []
"""

READING_EXPLANATIONS = f"""
WITH {REQUESTS_CTE}, {RANKED_CROPS_CTE}, {CROP_STATISTICS_CTE},
bands(measurement, low, high) AS (
    VALUES ('n', 40, 100), ('p', 40, 100), ('k', 40, 100), ('temperature', 18, 35), ('ph', 5.5, 8),
           ('rainfall', 50, 150)
)
SELECT request_id, measurement, crop, reading, mean AS ideal,
       CASE WHEN mean > 0 THEN 100 * abs(reading - mean) / mean WHEN mean <= 0 THEN 0 END AS deviation_pct,
       CASE WHEN round(deviation_pct, 9) < 15 THEN 'optimal' WHEN round(deviation_pct, 9) < 30 THEN 'acceptable'
            WHEN mean IS NOT NULL THEN 'suboptimal' END AS fit,
       CASE WHEN reading < low THEN 'low' WHEN reading > high THEN 'high' WHEN low > 0 THEN 'normal' END AS band
FROM (SELECT request_id, {UNPIVOT_MEASUREMENTS_SQL} FROM requests) JOIN ranked USING (request_id)
LEFT JOIN by_crop USING (crop, measurement) LEFT JOIN bands USING (measurement)
WHERE place = 1 AND reading IS NOT NULL
"""

REQUEST_WARNINGS = f"""
WITH {REQUESTS_CTE}
SELECT request_id,
       if(n > 120, ['high_n'], []) || if(p > 120, ['high_p'], []) || if(k > 180, ['high_k'], [])
       || if(n < 20, ['low_n'], []) || if(p < 10, ['low_p'], []) || if(k < 10, ['low_k'], [])
       || if(temperature > 40, ['heat'], []) || if(temperature < 10, ['cold'], [])
       || if(rainfall < 50, ['drought'], []) || if(rainfall > 250, ['flood'], [])
       || if(ph < 5, ['acidic'], []) || if(ph > 8, ['alkaline'], []) AS warnings,
       if(n > 150 OR k > 200, ['nutrients'], []) || if(ph NOT BETWEEN 3.5 AND 9.5, ['ph'], [])
       || if(temperature NOT BETWEEN 5 AND 45, ['temperature'], [])
       || if(rainfall NOT BETWEEN 10 AND 300, ['rainfall'], []) AS implausible
FROM requests
"""

CLIMATE_SCENARIOS = f"""
WITH {REQUESTS_CTE}, {RANKED_CROPS_CTE},
scenarios(scenario, alert_level, candidates) AS (
    VALUES ('drought', 'warning', ['chickpea', 'mothbeans', 'pigeonpeas', 'groundnuts']),
           ('flood', 'warning', ['rice', 'jute', 'coconut']), ('heat', 'error', []),
           ('cold', 'info', ['apple', 'grapes', 'lentil']), ('arid', 'info', []),
           ('tropical', 'success', ['rice', 'banana', 'coconut', 'papaya'])
)
SELECT request_id, scenario, alert_level,
       coalesce(list(crop ORDER BY place) FILTER (list_contains(candidates, crop)), [])[:3] AS alternatives
FROM requests
JOIN scenarios ON CASE scenario
    WHEN 'drought' THEN rainfall < 60 WHEN 'flood' THEN rainfall > 250 WHEN 'heat' THEN temperature > 35
    WHEN 'cold' THEN temperature < 15 WHEN 'arid' THEN rainfall < 80 AND humidity < 50
    ELSE rainfall > 200 AND temperature > 25 AND humidity > 70 END
LEFT JOIN ranked USING (request_id) GROUP BY ALL
"""

UNUSUAL_READINGS = f"""
WITH {REQUESTS_CTE}, {RANKED_CROPS_CTE}, {OVERALL_STATISTICS_CTE}
SELECT request_id, measurement, reading, abs(reading - mean) / std AS z_score, mean - 2 * std AS expected_low,
       mean + 2 * std AS expected_high, 100 * prob AS confidence, 70 * prob AS adjusted_confidence
FROM (SELECT request_id, {UNPIVOT_MEASUREMENTS_SQL} FROM requests) JOIN overall USING (measurement)
LEFT JOIN (FROM ranked WHERE place = 1) USING (request_id) WHERE std > 0 AND z_score > 2.5
"""

RECOMMENDED_CROP_PROFILES = f"""
WITH {INTERACTIONS_CTE}
SELECT interaction_id, lower(recommended_crop) AS crop, sheet.crop IS NOT NULL AS has_profile,
       coalesce(economic_value, 'N/A') AS economic_value, coalesce(water_efficiency, 'N/A') AS water_efficiency,
       coalesce(market_demand, 'N/A') AS market_demand, coalesce(sustainability, 'N/A') AS sustainability,
       coalesce(labor_intensity, 'N/A') AS labor_intensity, coalesce(season, 'N/A') AS season,
       coalesce(typical_yield, 'N/A') AS typical_yield, coalesce(market_price, 'N/A') AS market_price,
       coalesce(description, 'No description available for this crop.') AS description
FROM visits LEFT JOIN crop_profiles sheet ON sheet.crop = lower(recommended_crop)
"""
