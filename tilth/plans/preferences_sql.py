"""Brute-force DuckDB reference queries for the user-based collaborative filtering jobs."""

from tilth.plans.common_sql import ESTIMATED_RATINGS_CTE, SIMILARITIES_CTE

USER_CONNECTIONS = f"""
WITH {SIMILARITIES_CTE},
users AS (SELECT user_id, count(*) AS crops_rated, avg(rating) AS mean_rating FROM current_ratings GROUP BY 1)
SELECT users.*, count(similarity) AS neighbors, coalesce(sum(similarity), 0) AS similarity_sum
FROM users LEFT JOIN (FROM similarities WHERE similarity >= 0.1) USING (user_id)
WHERE (SELECT count(*) FROM crop_ratings) >= 20 GROUP BY ALL
"""

SIMILAR_USERS = f"""
WITH {SIMILARITIES_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, other))::INT AS place,
       other AS similar_user, similarity
FROM similarities WHERE similarity > 0 QUALIFY place <= 3
"""

PREDICTED_RATINGS = f"""
WITH {ESTIMATED_RATINGS_CTE}
SELECT user_id, crop, rating AS predicted_rating, coalesce(basis, 'none') AS basis, (rating - 1) / 4 AS cf_score
FROM (SELECT DISTINCT user_id, recommended_crop AS crop FROM interactions WHERE user_id IS NOT NULL)
LEFT JOIN known_ratings USING (user_id, crop)
"""

UNRATED_CROP_SUGGESTIONS = f"""
WITH {ESTIMATED_RATINGS_CTE}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, crop))::INT AS place,
       crop, rating AS predicted_rating, raters
FROM estimates QUALIFY place <= 5
"""
