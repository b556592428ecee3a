"""DuckDB reference queries for the expected streaming aggregates after all input has been processed."""

from tilth.plans.common_sql import CROP_STATISTICS_CTE

RATING_TOTALS = """
SELECT scope, name, count(*) AS ratings, avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
FROM (SELECT *, unnest(['all', 'crop', 'user']) AS scope, unnest(['*', crop, user_id]) AS name FROM crop_ratings)
WHERE name IS NOT NULL GROUP BY ALL
"""

REQUIREMENTS_BY_MEASUREMENT = f"WITH {CROP_STATISTICS_CTE} SELECT * FROM by_crop"
