"""DuckDB reference queries for the dashboard jobs."""

from tilth.plans.common_sql import CROP_MEANS_CTE, PREDICTIONS_CTE

HEADLINE_METRICS = f"""
WITH {PREDICTIONS_CTE},
leaders AS (
    SELECT model, predicted_crop FROM predictions GROUP BY model, predicted_crop
    QUALIFY rank() OVER (PARTITION BY model ORDER BY count(*) DESC) = 1
)
SELECT model, count(*) AS total_samples, count(DISTINCT true_crop) AS total_crops,
       count(*) FILTER (hit) AS correct_predictions, avg(hit::INT) AS prediction_accuracy,
       avg(confidence) AS avg_confidence, avg(n) AS avg_n, avg(p) AS avg_p, avg(k) AS avg_k,
       (SELECT list_sort(list(l.predicted_crop)) FROM leaders l WHERE l.model = t.model) AS most_recommended,
       avg(prediction_accuracy) OVER () AS avg_model_accuracy
FROM predictions t GROUP BY model
"""

_NUTRIENT_LEVEL_SQL = (
    "if(avg({0}) < 40, 'Low', if(avg({0}) < 80, 'Medium', 'High'))".format
)

CROP_CARDS = f"""
WITH {PREDICTIONS_CTE}, {CROP_MEANS_CTE},
cards AS (
    SELECT model, true_crop AS crop, count(*) AS trials, avg(hit::INT) AS accuracy,
           {_NUTRIENT_LEVEL_SQL("n")} || ' N, ' || {_NUTRIENT_LEVEL_SQL("p")} || ' P, ' || {_NUTRIENT_LEVEL_SQL("k")} || ' K' AS npk_category,
           if(avg(temperature) < 20, 'Cool', 'Warm') || if(avg(rainfall) < 100, ' & Dry', ' & Wet')
               AS climate_type
    FROM predictions GROUP BY model, true_crop
)
SELECT cards.*, category, economic_value, n AS required_n, rainfall AS required_rainfall
FROM cards LEFT JOIN crop_categories USING (crop) LEFT JOIN means USING (crop)
"""
