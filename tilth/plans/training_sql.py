"""Brute-force DuckDB reference query for k-nearest neighbors, the only classifier with an exact expected result."""

from tilth.plans.common_sql import HAS_ALL_MEASUREMENTS_SQL, build_standardized_cte

NEAREST_NEIGHBOR_VOTES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY sample_id) % 5 = 0 AS held_out
    FROM soil_samples WHERE label IS NOT NULL AND {HAS_ALL_MEASUREMENTS_SQL}
),
{build_standardized_cte("points", "numbered", "sample_id, label, held_out", fitted_on="NOT held_out")},
pairs AS (
    SELECT q.sample_id, q.label, t.sample_id AS voter, t.label AS vote,
           list_distance(q.vector, t.vector) AS distance
    FROM points q JOIN points t ON q.held_out AND NOT t.held_out
),
nearest AS (
    SELECT sample_id, label, min_by({{'vote': vote, 'distance': distance}}, (round(distance, 9), voter), 5) AS five
    FROM pairs GROUP BY ALL
)
SELECT sample_id, label, vote AS predicted_crop, count(*)::INT AS votes,
       max(max(distance)) OVER (PARTITION BY sample_id) AS radius
FROM (SELECT sample_id, label, unnest(five, recursive := true) FROM nearest) GROUP BY sample_id, label, vote
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY votes DESC, vote) = 1
"""
