"""Brute-force DuckDB reference queries for the deterministic clustering results."""

from tilth.plans.common_sql import CROP_MEANS_CTE, build_standardized_cte

_DENSITY_CLUSTERS_CTE = """links AS (
    SELECT a.{key} AS point, b.{key} AS other
    FROM points a JOIN points b ON list_distance(a.vector, b.vector) <= {radius}
),
reached(point, origin) AS (
    SELECT point, point FROM links GROUP BY point HAVING point = min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (point)
),
clusters AS (
    FROM (SELECT point, count(*) - 1 AS neighbors FROM links GROUP BY point)
    JOIN (SELECT point, min(origin) AS root FROM reached GROUP BY point) USING (point)
)""".format

CROP_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {CROP_MEANS_CTE}, {build_standardized_cte("points", "means", "crop")}, {_DENSITY_CLUSTERS_CTE(key="crop", radius=1.5)}
SELECT point AS crop, neighbors,
       if(neighbors = 0, -1, dense_rank() OVER (PARTITION BY neighbors = 0 ORDER BY root) - 1)::INT AS cluster_id,
       neighbors = 0 AS is_outlier
FROM clusters
"""

SITE_DENSITY_CLUSTERS = f"""
WITH RECURSIVE {build_standardized_cte("points", "sites", "site_id")}, {_DENSITY_CLUSTERS_CTE(key="site_id", radius=0.25)}
SELECT point AS site_id, neighbors, if(neighbors > 0, root, NULL) AS cluster_id,
       if(neighbors > 0, count(*) OVER (PARTITION BY root), NULL) AS cluster_size
FROM clusters
"""

SEPARATION_SCORES = f"""
WITH {build_standardized_cte("points", "(FROM soil_samples WHERE label IS NOT NULL)", "sample_id, label")},
centres AS (
    SELECT label, list(mean ORDER BY axis) AS centre
    FROM (SELECT label, axis, avg(vector[axis]) AS mean FROM points, range(1, 8) axes(axis) GROUP BY ALL)
    GROUP BY label
),
shapes AS (
    SELECT label, centre, count(*) AS size, avg(list_distance(vector, centre)) AS radius,
           sum(list_distance(vector, centre) ** 2) AS scatter
    FROM points JOIN centres USING (label) GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT max(coalesce((a.radius + b.radius) / nullif(list_distance(a.centre, b.centre), 0), 0))
               FROM shapes b WHERE b.label <> a.label) AS likeness
    FROM shapes a
)
SELECT coalesce(sum(size), 0)::BIGINT AS samples, count(*) AS crops,
       sum(size * list_dot_product(centre, centre)) / nullif(crops - 1, 0)
           / (nullif(sum(scatter), 0) / (samples - crops)) AS calinski_harabasz,
       avg(likeness) AS davies_bouldin,
       CASE WHEN davies_bouldin < 1 THEN 'EXCELLENT' WHEN davies_bouldin < 1.5 THEN 'GOOD'
            WHEN crops > 1 THEN 'FAIR' END AS verdict
FROM compared
"""
