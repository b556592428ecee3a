"""DuckDB reference queries for the evaluation jobs."""

from tilth.plans.common_sql import (
    CONFIDENCE_BANDS_CTE,
    UNPIVOT_MEASUREMENTS_SQL,
    PREDICTIONS_CTE,
    MEASUREMENT_COLUMNS_SQL,
)
from tilth.plans.requirements_sql import RANGE_OVERLAPS

NUMBERED_PREDICTIONS = f"""
WITH {PREDICTIONS_CTE}, {CONFIDENCE_BANDS_CTE}
SELECT trial_id, model, true_crop, predicted_crop, hit::INT AS is_correct, confidence, confidence_category,
       prob AS true_crop_prob,
       if(hit, NULL, row_number() OVER (PARTITION BY model, hit ORDER BY trial_id)) AS error_no
FROM predictions
LEFT JOIN (SELECT trial_id, model, prob FROM listed WHERE crop = true_crop) USING (trial_id, model)
LEFT JOIN bands ON confidence > above AND confidence <= up_to
"""

FIRST_ERRORS = f"""
SELECT model, error_no::INT AS error_no, trial_id, {MEASUREMENT_COLUMNS_SQL}, true_crop, predicted_crop, confidence, true_crop_prob
FROM ({NUMBERED_PREDICTIONS}) JOIN trial_scores USING (trial_id, model, true_crop) WHERE error_no <= 10
"""

SCOREBOARD = f"""
WITH {PREDICTIONS_CTE},
recalls AS (SELECT model, true_crop AS crop, avg(hit::INT) AS recall FROM predictions GROUP BY ALL),
precisions AS (SELECT model, predicted_crop AS crop, avg(hit::INT) AS exactness FROM predictions GROUP BY ALL),
macros AS (
    SELECT model, avg(coalesce(exactness, 0)) AS macro_precision, avg(coalesce(recall, 0)) AS macro_recall,
           avg(if(exactness + recall > 0, 2 * exactness * recall / (exactness + recall), 0)) AS macro_f1
    FROM recalls FULL JOIN precisions USING (model, crop) GROUP BY model
)
SELECT *, row_number() OVER (ORDER BY accuracy DESC, model) = 1 AS is_best
FROM (SELECT model, count(*) AS trials, avg(hit::INT) AS accuracy FROM predictions GROUP BY model)
JOIN macros USING (model)
"""

ERROR_SUMMARY = f"""
WITH {PREDICTIONS_CTE},
missed AS (SELECT model, true_crop AS crop, count(*) AS errors FROM predictions WHERE NOT hit GROUP BY ALL),
advised AS (SELECT model, predicted_crop AS crop, count(*) AS errors FROM predictions WHERE NOT hit GROUP BY ALL)
SELECT model, count(*) FILTER (hit) AS correct, count(*) FILTER (NOT hit) AS errors,
       100 * avg((NOT hit)::INT) AS error_pct, avg(confidence) FILTER (NOT hit) AS error_confidence,
       avg(confidence) FILTER (hit) AS correct_confidence,
       (SELECT coalesce(list(crop ORDER BY m.errors DESC, crop)[:10], []) FROM missed m WHERE m.model = p.model)
           AS most_missed,
       (SELECT coalesce(list(crop ORDER BY a.errors DESC, crop)[:10], []) FROM advised a WHERE a.model = p.model)
           AS most_wrongly_predicted
FROM predictions p GROUP BY model
"""

ACCURACY_BY_CONFIDENCE = f"""
WITH {PREDICTIONS_CTE}, {CONFIDENCE_BANDS_CTE}
SELECT *, 100 * correct / nullif(predictions, 0) AS accuracy_pct, 100 - accuracy_pct AS error_pct
FROM (SELECT model, confidence_category,
             count(*) FILTER (confidence > above AND confidence <= up_to) AS predictions,
             count(*) FILTER (confidence > above AND confidence <= up_to AND hit) AS correct
      FROM predictions, bands GROUP BY ALL)
"""

CONFIDENCE_HISTOGRAM = f"""
WITH {PREDICTIONS_CTE}
SELECT model, bin, 5e0 * bin AS bin_start, 5e0 * (bin + 1) AS bin_end, count(*) FILTER (hit) AS correct,
       count(*) FILTER (NOT hit) AS errors
FROM (SELECT *, least(floor(confidence * 20 / 100), 19)::INT AS bin FROM predictions) GROUP BY model, bin
"""

THRESHOLD_SWEEP = f"""
WITH {PREDICTIONS_CTE},
tried AS (
    SELECT *, unnest([50, 60, 70, 75, 80, 85, 90, 95]) AS threshold
    FROM (SELECT *, count(*) OVER (PARTITION BY model) AS total FROM predictions)
),
sweep AS (
    SELECT model, threshold, count(*) AS predictions, count(*) FILTER (NOT hit) AS errors,
           100 * count(*) / max(total) AS coverage_pct, 100 * count(*) FILTER (hit) / count(*) AS accuracy_pct
    FROM tried WHERE confidence >= threshold GROUP BY ALL
)
SELECT *, (threshold = min(threshold) FILTER (accuracy_pct >= 99) OVER (PARTITION BY model)) IS TRUE
              AS recommended
FROM sweep
"""

CONFUSION_MATRIX = f"""
WITH {PREDICTIONS_CTE},
crops AS (SELECT DISTINCT model, unnest([crop, true_crop]) AS crop FROM listed WHERE true_crop IS NOT NULL),
marked AS (
    SELECT c.model, crop,
           row_number() OVER (PARTITION BY c.model ORDER BY count(*) FILTER (NOT hit) DESC, crop) <= 5 AS bad
    FROM crops c LEFT JOIN predictions p ON p.model = c.model AND true_crop = crop GROUP BY c.model, crop
),
cells AS (
    SELECT a.model, a.crop AS true_crop, b.crop AS predicted_crop, a.bad AND b.bad AS focus,
           count(trial_id) AS trials
    FROM marked a JOIN marked b USING (model)
    LEFT JOIN predictions p ON p.model = a.model AND p.true_crop = a.crop AND p.predicted_crop = b.crop
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (focus), coalesce(trials / nullif(sum(trials) OVER line, 0), 0) AS row_share,
       if(focus, trials / nullif(sum(trials) FILTER (focus) OVER line, 0), NULL) AS focus_share
FROM cells WINDOW line AS (PARTITION BY model, true_crop)
"""

CONFUSED_PAIRS = f"""
WITH {PREDICTIONS_CTE},
cells AS (SELECT model, true_crop, predicted_crop, count(*) AS errors FROM predictions WHERE NOT hit GROUP BY ALL)
SELECT a.*, coalesce(b.errors, 0) AS reverse_errors, a.errors + reverse_errors AS mutual_errors,
       (row_number() OVER (PARTITION BY a.model ORDER BY a.errors DESC, a.true_crop, a.predicted_crop))::INT
           AS place
FROM cells a
LEFT JOIN cells b ON a.model = b.model AND a.true_crop = b.predicted_crop AND a.predicted_crop = b.true_crop
"""

WORST_PAIR_OVERLAPS = f"""
WITH {PREDICTIONS_CTE},
worst AS (
    SELECT model, least(true_crop, predicted_crop) AS crop_a, greatest(true_crop, predicted_crop) AS crop_b,
           count(*) AS mutual_errors
    FROM predictions WHERE NOT hit GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY mutual_errors DESC, crop_a, crop_b) = 1
)
SELECT * FROM worst JOIN ({RANGE_OVERLAPS}) USING (crop_a, crop_b)
"""

PER_CROP_PERFORMANCE = f"""
WITH {PREDICTIONS_CTE}
SELECT model, true_crop AS crop, count(*) AS trials, count(*) FILTER (hit) AS correct,
       trials - correct AS errors, 100 * correct / trials AS accuracy_pct, avg(confidence) AS avg_confidence,
       (SELECT count(*) * 4 // 5 FROM soil_samples WHERE label = true_crop) AS est_train_size,
       accuracy_pct < 90 AS needs_data
FROM predictions GROUP BY model, true_crop
"""

MEASUREMENTS_BY_OUTCOME = f"""
WITH {PREDICTIONS_CTE}
SELECT model, coalesce(true_crop, '*') AS crop, measurement, avg(reading) FILTER (NOT hit) AS error_mean,
       stddev_samp(reading) FILTER (NOT hit) AS error_std, avg(reading) FILTER (hit) AS correct_mean,
       stddev_samp(reading) FILTER (hit) AS correct_std, error_mean - correct_mean AS difference
FROM (SELECT *, {UNPIVOT_MEASUREMENTS_SQL} FROM predictions) GROUP BY model, measurement, ROLLUP (true_crop)
"""

HISTOGRAMS_BY_OUTCOME = f"""
WITH {PREDICTIONS_CTE},
binned AS (
    SELECT *, min(reading) OVER each AS low, max(reading) OVER each - low AS span,
           if(span = 0, 0, least(floor(20 * (reading - low) / span), 19))::INT AS bin
    FROM (SELECT model, hit, {UNPIVOT_MEASUREMENTS_SQL} FROM predictions) WINDOW each AS (PARTITION BY measurement)
)
SELECT model, measurement, bin, low + bin * span / 20 AS bin_start, low + (bin + 1) * span / 20 AS bin_end,
       count(*) FILTER (hit) AS correct, count(*) FILTER (NOT hit) AS errors
FROM binned GROUP BY ALL
"""

WEIGHTED_VOTES = f"""
WITH {PREDICTIONS_CTE},
weights AS (
    SELECT model, avg(hit::INT) AS weight FROM predictions WHERE model IN ('forest', 'boosted', 'svm')
    GROUP BY model HAVING weight > 0
),
voters AS (
    SELECT trial_id, count(*)::INT AS models, sum(weight) AS total
    FROM trial_scores JOIN weights USING (model) GROUP BY trial_id
),
scores AS (
    SELECT trial_id, models, crop, sum(weight * prob) / max(total) AS score
    FROM listed JOIN weights USING (model) JOIN voters USING (trial_id) GROUP BY ALL
)
SELECT trial_id, models, crop AS predicted_crop, 100 * score AS confidence
FROM scores QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY round(score, 9) DESC, crop) = 1
"""
