"""DuckDB reference queries for the crop requirement jobs."""

from tilth.plans.common_sql import (
    CROP_MEANS_CTE,
    CROP_STATISTICS_CTE,
    UNPIVOT_MEASUREMENTS_SQL,
    MEASUREMENT_NAMES_SQL,
    REQUESTS_CTE,
    build_standardized_cte,
)

STORED_TABLE_SIZES = """
SELECT unnest(['crops', 'crop_requirements']) AS table_name, unnest([samples, crops]) AS row_count,
       crops AS total_crops
FROM (SELECT count(*) AS samples, count(DISTINCT label) AS crops FROM soil_samples)
"""

CROP_REQUIREMENTS = """
SELECT label AS crop,
       avg(n) AS n_avg, min(n) AS n_min, max(n) AS n_max, stddev_samp(n) AS n_std,
       avg(p) AS p_avg, min(p) AS p_min, max(p) AS p_max, stddev_samp(p) AS p_std,
       avg(k) AS k_avg, min(k) AS k_min, max(k) AS k_max, stddev_samp(k) AS k_std,
       avg(temperature) AS temp_avg, min(temperature) AS temp_min, max(temperature) AS temp_max,
       stddev_samp(temperature) AS temp_std,
       avg(humidity) AS humidity_avg, min(humidity) AS humidity_min, max(humidity) AS humidity_max,
       stddev_samp(humidity) AS humidity_std,
       avg(ph) AS ph_avg, min(ph) AS ph_min, max(ph) AS ph_max, stddev_samp(ph) AS ph_std,
       avg(rainfall) AS rainfall_avg, min(rainfall) AS rainfall_min, max(rainfall) AS rainfall_max,
       stddev_samp(rainfall) AS rainfall_std
FROM soil_samples WHERE label IS NOT NULL GROUP BY label
"""

SHORTLISTS = f"""
WITH {CROP_STATISTICS_CTE}, {CROP_MEANS_CTE},
balanced AS (SELECT crop FROM means WHERE n BETWEEN 40 AND 80 AND p BETWEEN 40 AND 80 AND k BETWEEN 40 AND 80),
members AS (
    SELECT 'low_nitrogen' AS shortlist, mean AS key, * FROM by_crop WHERE measurement = 'n' AND mean < 50
    UNION ALL SELECT 'cool_climate', mean, * FROM by_crop WHERE measurement = 'temperature' AND mean < 20
    UNION ALL SELECT 'drought_tolerant', mean, * FROM by_crop WHERE measurement = 'rainfall' AND mean < 80
    UNION ALL SELECT 'acidic_soil', mean, * FROM by_crop WHERE measurement = 'ph' AND mean < 6
    UNION ALL SELECT 'high_nitrogen', -mean, * FROM by_crop WHERE measurement = 'n' AND mean > 80
    UNION ALL SELECT 'heat_tolerant', -mean, * FROM by_crop WHERE measurement = 'temperature' AND mean > 30
    UNION ALL SELECT 'high_rainfall', -mean, * FROM by_crop WHERE measurement = 'rainfall' AND mean > 200
    UNION ALL SELECT 'alkaline_soil', -mean, * FROM by_crop WHERE measurement = 'ph' AND mean > 7.5
    UNION ALL SELECT 'top_phosphorus', -mean, * FROM by_crop WHERE measurement = 'p' AND samples > 0
    UNION ALL SELECT 'top_potassium', -mean, * FROM by_crop WHERE measurement = 'k' AND samples > 0
    UNION ALL SELECT 'ph_flexible', minimum - maximum, * FROM by_crop
              WHERE measurement = 'ph' AND maximum - minimum > 2
    UNION ALL SELECT 'balanced_npk', 0, * FROM by_crop WHERE measurement = 'n' AND crop IN (FROM balanced)
)
SELECT shortlist, crop, (row_number() OVER (PARTITION BY shortlist ORDER BY key, crop))::INT AS place,
       mean, minimum, maximum
FROM members QUALIFY place <= 5 OR NOT starts_with(shortlist, 'top_')
"""

REQUIREMENT_CLASSES = f"""
WITH {CROP_MEANS_CTE}
SELECT crop, n AS n_avg, temperature AS temp_avg, rainfall AS rainfall_avg,
       CASE WHEN n < 40 THEN 'Low N (Nitrogen Fixers)' WHEN n < 80 THEN 'Medium N'
            ELSE 'High N (Heavy Feeders)' END AS nitrogen_category,
       CASE WHEN temperature < 20 AND rainfall < 100 THEN 'Cool & Dry'
            WHEN temperature < 20 AND rainfall >= 100 THEN 'Cool & Wet'
            WHEN temperature >= 20 AND rainfall < 100 THEN 'Warm & Dry'
            ELSE 'Warm & Wet (Tropical)' END AS climate_type,
       CASE WHEN rainfall < 60 THEN 'Very Low (Drought Tolerant)' WHEN rainfall < 120 THEN 'Low to Moderate'
            WHEN rainfall < 180 THEN 'Moderate to High'
            ELSE 'Very High (Water Intensive)' END AS water_requirement
FROM means
"""

CROPS_PER_CLASS = f"""
SELECT scheme, category, count(*) AS crop_count, string_agg(crop, ', ' ORDER BY crop) AS crops
FROM (SELECT crop, unnest(['nitrogen', 'climate']) AS scheme,
             unnest([split_part(nitrogen_category, ' ', 1) || ' N Crops', climate_type]) AS category
      FROM ({REQUIREMENT_CLASSES}))
GROUP BY ALL
"""

ROTATION_PLAN = f"""
WITH {CROP_MEANS_CTE}
SELECT stage, ['nitrogen_fixing', 'heavy_feeder', 'moderate_feeder'][stage] AS role, count(*) AS crop_count,
       list(crop ORDER BY crop) AS crops
FROM (SELECT crop, CASE WHEN n < 50 THEN 1 WHEN n > 80 THEN 2 ELSE 3 END AS stage FROM means) GROUP BY stage
"""

OVERALL_RANGES = f"""
WITH {CROP_STATISTICS_CTE}
SELECT feature, avg(mean) AS overall_avg, min(minimum) AS overall_min, max(maximum) AS overall_max
FROM (SELECT unnest({MEASUREMENT_NAMES_SQL}) AS measurement,
             unnest(['Nitrogen', 'Phosphorus', 'Potassium', 'Temperature', 'Humidity', 'pH', 'Rainfall'])
                 AS feature)
LEFT JOIN by_crop USING (measurement) GROUP BY feature
"""

SUITABLE_CROPS = f"""
WITH {CROP_STATISTICS_CTE}, {CROP_MEANS_CTE}, {REQUESTS_CTE},
matches AS (
    SELECT request_id, crop FROM (SELECT request_id, {UNPIVOT_MEASUREMENTS_SQL} FROM requests) JOIN by_crop USING (measurement)
    WHERE reading BETWEEN minimum AND maximum GROUP BY ALL HAVING count(*) = 7
)
SELECT request_id, crop, n AS ideal_n, p AS ideal_p, k AS ideal_k, temperature AS ideal_temp
FROM matches JOIN means USING (crop)
"""

NUTRIENT_SUBSTITUTES = f"""
WITH {CROP_MEANS_CTE},
pairs AS (
    SELECT a.crop, b.crop AS similar_crop, abs(a.n - b.n) AS n_difference, abs(a.p - b.p) AS p_difference,
           abs(a.k - b.k) AS k_difference, n_difference + p_difference + k_difference AS total_difference
    FROM means a JOIN means b ON a.crop <> b.crop
)
SELECT crop,
       (row_number() OVER (PARTITION BY crop ORDER BY round(total_difference, 2), similar_crop))::INT AS place,
       * EXCLUDE (crop)
FROM pairs WHERE total_difference IS NOT NULL QUALIFY place <= 5
"""

SIMILAR_CROPS = f"""
WITH {CROP_MEANS_CTE}, {build_standardized_cte("points", "means", "crop")},
pairs AS (
    SELECT a.crop, b.crop AS similar_crop, list_distance(a.vector, b.vector) AS distance
    FROM points a JOIN points b ON a.crop <> b.crop
)
SELECT crop, (row_number() OVER (PARTITION BY crop ORDER BY round(distance, 9), similar_crop))::INT AS place,
       similar_crop, distance
FROM pairs QUALIFY place <= 5
"""

RANGE_OVERLAPS = f"""
WITH {CROP_STATISTICS_CTE}
SELECT * EXCLUDE (shared) FROM (
    SELECT a.crop AS crop_a, b.crop AS crop_b, measurement, a.mean AS mean_a, b.mean AS mean_b,
           abs(a.mean - b.mean) AS difference,
           least(a.maximum, b.maximum) - greatest(a.minimum, b.minimum) AS shared,
           if(shared > 0, 200 * shared / (a.maximum - a.minimum + b.maximum - b.minimum), 0) AS overlap_pct,
           round(overlap_pct, 9) > 80 AS high_overlap
    FROM by_crop a JOIN by_crop b USING (measurement) WHERE a.crop < b.crop AND a.samples * b.samples > 0
)
"""

SAMPLES_WITH_CROP_MEANS = f"""
WITH {CROP_MEANS_CTE}
SELECT s.*, m.n AS n_avg, m.p AS p_avg, m.k AS k_avg, m.temperature AS temp_avg, m.humidity AS humidity_avg,
       m.ph AS ph_avg, m.rainfall AS rainfall_avg
FROM soil_samples s LEFT JOIN means m ON label = crop
"""
