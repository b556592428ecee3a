"""DuckDB reference queries for the exploration jobs."""

from tilth.plans.common_sql import (
    UNPIVOT_MEASUREMENTS_SQL,
    HAS_ALL_MEASUREMENTS_SQL,
    MEASUREMENT_NAMES_SQL,
    OVERALL_STATISTICS_CTE,
    SAMPLE_READINGS_CTE,
)

MEASUREMENT_DESCRIPTIONS = f"""
WITH {SAMPLE_READINGS_CTE}
SELECT measurement, count(reading) AS present, count(sample_id) - count(reading) AS missing, avg(reading) AS mean,
       stddev_samp(reading) AS std, min(reading) AS minimum, quantile_cont(reading, 0.25) AS q1,
       quantile_cont(reading, 0.5) AS median, quantile_cont(reading, 0.75) AS q3, max(reading) AS maximum
FROM (SELECT unnest({MEASUREMENT_NAMES_SQL}) AS measurement) LEFT JOIN sample_readings USING (measurement) GROUP BY measurement
"""

SAMPLE_OVERVIEW = f"""
SELECT count(*) AS total_samples, count(DISTINCT label) AS total_crops,
       count(label) FILTER ({HAS_ALL_MEASUREMENTS_SQL}) AS trainable_samples
FROM soil_samples
"""

MISSING_VALUE_COUNTS = """
SELECT coalesce(name, '*') AS column_name, sum(missing)::BIGINT AS missing
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM soil_samples) ON COLUMNS(*) INTO NAME name VALUE missing)
GROUP BY ROLLUP (name)
"""

CLASS_BALANCE = """
SELECT label AS crop, count(*) AS samples, samples / sum(samples) OVER () AS share,
       (row_number() OVER (ORDER BY samples DESC, label))::INT AS place,
       max(samples) OVER () / min(samples) OVER () AS imbalance_ratio, imbalance_ratio < 2 AS well_balanced
FROM soil_samples WHERE label IS NOT NULL GROUP BY label
"""

CORRELATIONS = f"""
WITH sample_readings AS (SELECT sample_id, {UNPIVOT_MEASUREMENTS_SQL} FROM (SELECT 1) LEFT JOIN soil_samples ON true),
pairs AS (
    SELECT a.measurement AS measurement_a, b.measurement AS measurement_b, [a.position, b.position] AS pair,
           count(a.reading + b.reading) AS samples,
           nullif(corr(a.reading, b.reading), 'NaN'::DOUBLE) AS correlation
    FROM sample_readings a JOIN sample_readings b ON a.sample_id IS NOT DISTINCT FROM b.sample_id
    WHERE a.position < b.position GROUP BY ALL
)
SELECT * EXCLUDE (pair), (row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, pair))::INT AS place,
       place <= 5 AS in_top_five
FROM pairs
"""

HISTOGRAMS = f"""
WITH {OVERALL_STATISTICS_CTE},
binned AS (
    SELECT measurement, unnest([label, '*']) AS crop, minimum, maximum - minimum AS span,
           if(span = 0, 0, least(floor(30 * (reading - minimum) / span), 29))::INT AS bin
    FROM sample_readings JOIN overall USING (measurement) WHERE reading IS NOT NULL
)
SELECT measurement, crop, bin, minimum + bin * span / 30 AS bin_start,
       minimum + (bin + 1) * span / 30 AS bin_end, count(*) AS samples
FROM binned WHERE crop IS NOT NULL GROUP BY ALL
"""

BOX_PLOT_OUTLIERS = f"""
WITH {SAMPLE_READINGS_CTE},
quartiles AS (
    SELECT measurement, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.75) AS q3
    FROM sample_readings GROUP BY measurement
)
SELECT sample_id, measurement, reading, if(reading < q1, 'low', 'high') AS side,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM sample_readings JOIN quartiles USING (measurement) WHERE reading NOT BETWEEN lower_fence AND upper_fence
"""

OUT_OF_RANGE_READINGS = f"""
WITH {SAMPLE_READINGS_CTE},
accepted(measurement, low, high) AS (
    VALUES ('n', 0, 140), ('p', 5, 145), ('k', 5, 205), ('temperature', 8, 44), ('humidity', 14, 100),
           ('ph', 3.5, 9.9), ('rainfall', 20, 300)
)
SELECT sample_id, measurement, label, reading, if(reading < low, low, high)::DOUBLE AS broken_bound
FROM sample_readings JOIN accepted USING (measurement) WHERE reading NOT BETWEEN low AND high
"""

FREQUENT_CROP_SAMPLES = f"""
SELECT sample_id, label, place AS crop_place, n, p, k, temperature, rainfall
FROM soil_samples JOIN ({CLASS_BALANCE}) ON crop = label WHERE place <= 11
"""

SITE_COVERAGE = f"""
WITH {OVERALL_STATISTICS_CTE},
checked AS (
    SELECT *, CASE WHEN std > 0 THEN abs(reading - mean) / std WHEN reading IS NOT NULL THEN 0 END AS z
    FROM (SELECT site_id, {UNPIVOT_MEASUREMENTS_SQL} FROM sites) LEFT JOIN overall USING (measurement)
)
SELECT site_id, (count(*) FILTER (reading BETWEEN minimum AND maximum))::INT AS in_range,
       (count(*) FILTER (z <= 2))::INT AS typical,
       CASE WHEN in_range < 7 THEN 'FAIL' WHEN typical >= 5 THEN 'PASS' ELSE 'CAUTION' END AS verdict,
       coalesce(list(measurement ORDER BY position) FILTER (z > 2), []) AS concerns
FROM checked GROUP BY site_id
"""
