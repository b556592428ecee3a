"""DuckDB reference queries for the feature engineering jobs."""

from tilth.plans.common_sql import (
    UNPIVOT_MEASUREMENTS_SQL,
    REQUESTS_CTE,
    SAMPLE_READINGS_CTE,
)

SAMPLE_FEATURES = """
SELECT *, n / nullif(p + k + 1, 0) AS npk_ratio, n / nullif(p + 1, 0) AS np_ratio,
       n / nullif(k + 1, 0) AS nk_ratio, p / nullif(k + 1, 0) AS pk_ratio, n + p + k AS nutrient_sum,
       if(nutrient_sum IS NULL, NULL, list_stddev_samp([n, p, k])) AS nutrient_balance,
       greatest(n, p, k) / nullif(nutrient_sum + 1, 0) AS nutrient_dominance,
       temperature * humidity / 100 AS temp_humidity_index,
       temperature * (100 - humidity) / 100 AS heat_stress_index,
       rainfall / nullif(temperature, 0) AS water_stress_index,
       rainfall * humidity / 100 AS moisture_availability,
       temperature * (100 - humidity) / if(rainfall = 0, 1, rainfall) AS evapotranspiration,
       abs(ph - 7) AS ph_deviation_neutral,
       (ph < 6.5 IS TRUE)::INT AS acidic_soil, (ph > 7.5 IS TRUE)::INT AS alkaline_soil,
       if(temperature > 30, 'tropical', if(temperature < 15, 'cool', 'temperate')) AS climate_zone,
       if(rainfall < 80, 'low', if(rainfall > 200, 'high', 'moderate')) AS rainfall_category,
       if(n > 0 AND n <= 150, if(n > 80, 'high', if(n > 40, 'medium', 'low')), NULL) AS n_category,
       if(p > 0 AND p <= 150, if(p > 80, 'high', if(p > 40, 'medium', 'low')), NULL) AS p_category,
       if(k > 0 AND k <= 210, if(k > 80, 'high', if(k > 40, 'medium', 'low')), NULL) AS k_category,
       ((temperature > 25 AND rainfall > 150 AND humidity > 70) IS TRUE)::INT AS tropical_suitability,
       ((temperature BETWEEN 15 AND 25 AND rainfall BETWEEN 80 AND 180) IS TRUE)::INT AS temperate_suitability,
       ((rainfall < 80 AND temperature > 20) IS TRUE)::INT AS arid_suitability
FROM soil_samples
"""

_CATEGORY_CODE_SQL = (
    "if({0} IS NULL, -1, dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)::INT".format
)

CATEGORY_CODES = f"""
SELECT sample_id, {_CATEGORY_CODE_SQL("label")} AS label_code, {_CATEGORY_CODE_SQL("climate_zone")} AS climate_zone_code,
       {_CATEGORY_CODE_SQL("rainfall_category")} AS rainfall_code, {_CATEGORY_CODE_SQL("n_category")} AS n_code,
       {_CATEGORY_CODE_SQL("p_category")} AS p_code, {_CATEGORY_CODE_SQL("k_category")} AS k_code
FROM ({SAMPLE_FEATURES})
"""

SERVING_FEATURES = f"""
WITH {REQUESTS_CTE}
SELECT request_id, n / nullif(p + 0.000001, 0) AS np_ratio, n / nullif(k + 0.000001, 0) AS nk_ratio,
       (n + p + k) / 3 AS npk_mean,
       ((n BETWEEN 0 AND 50) IS TRUE)::INT AS n_low, ((n > 50 AND n <= 100) IS TRUE)::INT AS n_medium,
       ((n > 100 AND n <= 150) IS TRUE)::INT AS n_high,
       ((k BETWEEN 0 AND 50) IS TRUE)::INT AS k_low, ((k > 50 AND k <= 100) IS TRUE)::INT AS k_medium,
       ((k > 100 AND k <= 200) IS TRUE)::INT AS k_high
FROM requests
"""

STANDARDIZED_REQUESTS = f"""
WITH {REQUESTS_CTE}, {SAMPLE_READINGS_CTE},
scaling AS (SELECT measurement, avg(reading) AS mean, stddev_pop(reading) AS std FROM sample_readings GROUP BY 1),
scaled AS (
    SELECT request_id, list((reading - mean) / if(std > 0, std, 1) ORDER BY position) AS z
    FROM (SELECT request_id, {UNPIVOT_MEASUREMENTS_SQL} FROM requests) LEFT JOIN scaling USING (measurement) GROUP BY request_id
)
SELECT request_id, z[1] AS n_z, z[2] AS p_z, z[3] AS k_z, z[4] AS temperature_z, z[5] AS humidity_z,
       z[6] AS ph_z, z[7] AS rainfall_z
FROM scaled
"""
