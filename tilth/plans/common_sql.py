"""DuckDB CTEs and SQL fragments shared by the ``*_sql`` modules."""

MEASUREMENT_COLUMNS_SQL = "n, p, k, temperature, humidity, ph, rainfall"
MEASUREMENT_NAMES_SQL = "['n', 'p', 'k', 'temperature', 'humidity', 'ph', 'rainfall']"
# Unpivots each row into seven rows, one per measurement, preserving nulls.
UNPIVOT_MEASUREMENTS_SQL = f"unnest({MEASUREMENT_NAMES_SQL}) AS measurement, unnest(range(7)) AS position, unnest([{MEASUREMENT_COLUMNS_SQL}]) AS reading"
HAS_ALL_MEASUREMENTS_SQL = (
    "n + p + k + temperature + humidity + ph + rainfall IS NOT NULL"
)
SUMMARY_AGGREGATES_SQL = """count(reading) AS samples, avg(reading) AS mean, min(reading) AS minimum,
             max(reading) AS maximum, stddev_samp(reading) AS std"""

SAMPLE_READINGS_CTE = f"sample_readings AS (SELECT sample_id, label, {UNPIVOT_MEASUREMENTS_SQL} FROM soil_samples)"

OVERALL_STATISTICS_CTE = f"""{SAMPLE_READINGS_CTE},
overall AS (SELECT measurement, {SUMMARY_AGGREGATES_SQL} FROM sample_readings GROUP BY measurement)"""

CROP_STATISTICS_CTE = f"""{SAMPLE_READINGS_CTE},
by_crop AS (
    SELECT label AS crop, measurement, {SUMMARY_AGGREGATES_SQL} FROM sample_readings WHERE label IS NOT NULL GROUP BY ALL
)"""

CROP_MEANS_CTE = """means AS (
    SELECT label AS crop, avg(n) AS n, avg(p) AS p, avg(k) AS k, avg(temperature) AS temperature,
           avg(humidity) AS humidity, avg(ph) AS ph, avg(rainfall) AS rainfall
    FROM soil_samples WHERE label IS NOT NULL GROUP BY label
)"""

REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM farm_requests)"
INTERACTIONS_CTE = "visits AS (SELECT DISTINCT * FROM interactions)"

RANKED_CROPS_CTE = """ranked AS (
    SELECT request_id, crop, prob,
           (row_number() OVER (PARTITION BY request_id ORDER BY prob DESC, crop))::INT AS place
    FROM (SELECT request_id, unnest(probs, recursive := true) FROM request_scores)
    WHERE request_id IN (SELECT request_id FROM farm_requests)
)"""

CONFIDENCE_BANDS_CTE = """bands(confidence_category, above, up_to) AS (
    VALUES ('Very Low (<50%)', 0, 50), ('Low (50-70%)', 50, 70), ('Medium (70-85%)', 70, 85),
           ('High (85-95%)', 85, 95), ('Very High (>95%)', 95, 100)
)"""

PREDICTIONS_CTE = """listed AS (SELECT * EXCLUDE (probs), unnest(probs, recursive := true) FROM trial_scores),
predictions AS (
    SELECT * EXCLUDE (crop, prob), crop AS predicted_crop, 100 * prob AS confidence, crop = true_crop AS hit
    FROM listed WHERE true_crop IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trial_id, model ORDER BY prob DESC, crop) = 1
)"""

CURRENT_RATINGS_CTE = """current_ratings AS (
    SELECT user_id, crop, rating, rated_at FROM crop_ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, crop ORDER BY rated_at DESC, rating DESC) = 1
)"""

SIMILARITIES_CTE = f"""{CURRENT_RATINGS_CTE},
sized AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS length FROM current_ratings),
similarities AS (
    SELECT a.user_id, b.user_id AS other,
           round(sum(a.rating * b.rating) / (any_value(a.length) * any_value(b.length)), 9) AS similarity
    FROM sized a JOIN sized b ON a.crop = b.crop AND a.user_id <> b.user_id
    WHERE a.length > 0 AND b.length > 0 GROUP BY ALL
)"""

ESTIMATED_RATINGS_CTE = f"""{SIMILARITIES_CTE},
estimates AS (
    SELECT * FROM (
        SELECT s.user_id, r.crop, count(*) AS raters,
               least(greatest(sum(similarity * rating) / sum(similarity), 1), 5) AS rating
        FROM similarities s JOIN current_ratings r ON r.user_id = s.other WHERE similarity >= 0.1 GROUP BY ALL
    ) ANTI JOIN current_ratings USING (user_id, crop)
),
known_ratings AS (
    SELECT user_id, crop, rating, 'own' AS basis FROM current_ratings
    UNION ALL SELECT user_id, crop, rating, 'neighbors' FROM estimates
)"""


def build_standardized_cte(
    cte_name: str, source: str, key_columns: str, fitted_on: str = "true"
) -> str:
    """Build a CTE of ``key_columns`` and a standardized ``vector`` for ``source`` rows with no null measurements."""
    return f"""{cte_name} AS (
        SELECT {key_columns}, list((reading - mean) / if(std > 0, std, 1) ORDER BY position) AS vector
        FROM (
            SELECT *, avg(reading) FILTER ({fitted_on}) OVER each AS mean,
                   stddev_pop(reading) FILTER ({fitted_on}) OVER each AS std
            FROM (SELECT *, {UNPIVOT_MEASUREMENTS_SQL} FROM {source} WHERE {HAS_ALL_MEASUREMENTS_SQL}) WINDOW each AS (PARTITION BY measurement)
        ) GROUP BY ALL
    )"""
