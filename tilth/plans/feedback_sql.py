"""DuckDB reference queries for the feedback jobs."""

from tilth.plans.common_sql import (
    CONFIDENCE_BANDS_CTE,
    CURRENT_RATINGS_CTE,
    INTERACTIONS_CTE,
    UNPIVOT_MEASUREMENTS_SQL,
    OVERALL_STATISTICS_CTE,
    MEASUREMENT_COLUMNS_SQL,
)

INTERACTION_LOG = f"""
WITH {INTERACTIONS_CTE}
SELECT interaction_id, nullif(user_id, '') AS user_id, logged_at, {MEASUREMENT_COLUMNS_SQL},
       nullif(recommended_crop, '') AS recommended_crop, confidence, nullif(method, '') AS method,
       nullif(action, '') AS action,
       nullif(coalesce(crop_planted, if(starts_with(action, 'planted_'), action[9:], NULL)), '') AS crop_planted,
       nullif(location, '') AS location
FROM visits
"""

IMPLICIT_RATINGS = f"""
WITH {INTERACTIONS_CTE}
SELECT interaction_id, user_id, recommended_crop AS crop, if(action = 'rejected', 1, 3)::DOUBLE AS rating,
       'implicit' AS rating_type, logged_at AS rated_at
FROM visits WHERE user_id IS NOT NULL AND (starts_with(action, 'planted_') OR action = 'rejected')
"""

MERGED_RATING_LOG = f"""
SELECT *, false AS added FROM crop_ratings
UNION ALL BY NAME
SELECT *, true AS added FROM ({IMPLICIT_RATINGS}) ANTI JOIN crop_ratings USING (interaction_id)
"""

EXPERT_LOG = """
SELECT * REPLACE (if(expert_agreement = 'Disagree', expert_alternative, NULL) AS expert_alternative,
                  if(expert_agreement = 'Disagree', expert_reason, NULL) AS expert_reason)
FROM expert_feedback
"""

LATEST_RATINGS = f"WITH {CURRENT_RATINGS_CTE} SELECT * FROM current_ratings"

USER_RATING_HISTORY = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, crop))::INT AS place,
       crop, rating, rated_at
FROM current_ratings
"""

RATING_LOG_HEALTH = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT crop) AS crops,
       min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating,
       count(*) - count(rating) AS missing, count(*) FILTER (rating < 1 OR rating > 5) AS out_of_range,
       [count(*) FILTER (rating >= 1 AND rating < 2), count(*) FILTER (rating >= 2 AND rating < 3),
        count(*) FILTER (rating >= 3 AND rating < 4), count(*) FILTER (rating >= 4 AND rating < 5),
        count(*) FILTER (rating = 5)] AS star_counts,
       count(DISTINCT (user_id, crop)) FILTER (user_id IS NOT NULL) / nullif(users * crops, 0) AS density,
       ratings >= 20 AS can_train, ratings >= 50 AS personalization_active,
       ratings > 0 AND ratings % 50 = 0 AS at_milestone
FROM crop_ratings
"""

USER_HISTORIES = f"""
WITH {INTERACTIONS_CTE},
plantings AS (
    SELECT user_id, action[9:] AS crop, count(*) AS times, min(logged_at) AS since
    FROM visits WHERE starts_with(action, 'planted_') AND action <> 'planted_' GROUP BY ALL
),
favourites AS (
    SELECT user_id, sum(times)::BIGINT AS total, first(crop ORDER BY times DESC, since, crop) AS most_planted
    FROM plantings GROUP BY user_id
)
SELECT user_id, count(*) AS interaction_count, min(logged_at) AS first_at, max(logged_at) AS last_at,
       coalesce(total, 0) AS plantings, most_planted
FROM visits LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""

# DuckDB lowercases per character, so handle Unicode's two special cases (dotted I and final sigma) explicitly.
_NORMALIZED_LOCATION_SQL = r"""lower(regexp_replace(replace(trim(location, ' '), 'İ', 'i' || chr(775)),
                                     '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"""

ADOPTION_BY_LOCATION = f"""
WITH {INTERACTIONS_CTE}, {OVERALL_STATISTICS_CTE},
odd AS (
    SELECT interaction_id FROM (SELECT interaction_id, {UNPIVOT_MEASUREMENTS_SQL} FROM visits) JOIN overall USING (measurement)
    WHERE std > 0 AND abs(reading - mean) / std > 2.5
)
SELECT place_name, regexp_matches(place_name, 'global dataset|india|bangladesh') AS validated,
       count(*) AS interaction_count, count(*) FILTER (starts_with(action, 'planted_')) AS planted,
       count(*) FILTER (action = 'rejected') AS rejected, avg(confidence) AS avg_confidence,
       count(*) FILTER (interaction_id IN (FROM odd)) AS unusual
FROM (SELECT *, {_NORMALIZED_LOCATION_SQL} AS place_name FROM visits) WHERE place_name <> '' GROUP BY place_name
"""

EXPERT_AGREEMENT = f"""
WITH {CONFIDENCE_BANDS_CTE},
forms AS (
    SELECT model_recommendation AS crop, coalesce(confidence_category, 'Unknown') AS confidence_category,
           expert_agreement AS verdict, expert_alternative
    FROM expert_feedback LEFT JOIN bands ON model_confidence > above AND model_confidence <= up_to
),
favourites AS (
    SELECT crop, confidence_category, expert_alternative AS top_alternative
    FROM forms WHERE verdict = 'Disagree' AND expert_alternative IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY crop, confidence_category ORDER BY count(*) DESC, top_alternative) = 1
)
SELECT crop, confidence_category, count(*) AS reviews, count(*) FILTER (verdict = 'Agree') AS agree,
       count(*) FILTER (verdict = 'Disagree') AS disagree, count(*) FILTER (verdict = 'Uncertain') AS uncertain,
       avg((verdict = 'Agree')::INT) AS agree_share, top_alternative
FROM forms LEFT JOIN favourites USING (crop, confidence_category) GROUP BY ALL
"""

RATING_RECEIPTS = """
WITH graded AS (
    SELECT user_id, crop, rating, interaction_id, rated_at,
           CASE rating WHEN 1 THEN 'Failed' WHEN 2 THEN 'Poor' WHEN 3 THEN 'Average' WHEN 4 THEN 'Good'
                       WHEN 5 THEN 'Excellent' END AS grade,
           grade IS NOT NULL AS accepted
    FROM crop_ratings WHERE rating_type = 'explicit'
),
counted AS (
    SELECT *, if(accepted, (SELECT count(*) FROM crop_ratings WHERE rating_type != 'explicit') + row_number() OVER (
                  PARTITION BY accepted ORDER BY rated_at, user_id NULLS FIRST, crop, rating, interaction_id NULLS FIRST
              ), NULL) AS total_ratings
    FROM graded
)
SELECT *, coalesce(total_ratings % 50 = 0, false) AS at_milestone FROM counted
"""
