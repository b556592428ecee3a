"""DuckDB reference queries for the ingestion jobs."""

from tilth.plans.common_sql import UNPIVOT_MEASUREMENTS_SQL, MEASUREMENT_COLUMNS_SQL

_LAB_LINES_CTE = r"""raw AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM files)
),
split AS (SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields FROM raw),
picked AS (
    SELECT body.file_id, body.line_no, len(body.fields) = len(head.fields) AS fits,
           list_has_all(head.fields, wanted) AS complete,
           [body.fields[list_position(head.fields, name)] FOR name IN wanted] AS numbers,
           body.fields[coalesce(
               [list_position(head.fields, name)
                FOR name IN ['label', 'Label', 'LABEL', 'crop', 'Crop', 'target', 'class', 'recommendation']
                IF list_contains(head.fields, name)][1],
               len(head.fields))] AS crop
    FROM split body
    JOIN (SELECT *, ['N', 'P', 'K', 'temperature', 'humidity', 'ph', 'rainfall'] AS wanted
          FROM split WHERE line_no = 1) head USING (file_id)
    WHERE body.line_no > 1 AND body.line <> ''
),
judged AS (
    SELECT *, CASE WHEN NOT complete THEN 'bad_header' WHEN NOT fits THEN 'bad_field_count'
                   WHEN list_bool_or([x <> '' AND NOT regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                      FOR x IN numbers]) THEN 'bad_number'
                   ELSE 'ok' END AS status,
           if(status = 'ok', [try_cast(x AS DOUBLE) FOR x IN numbers], NULL) AS v
    FROM picked
),
lab_lines AS (
    SELECT file_id, line_no, status, v[1] AS n, v[2] AS p, v[3] AS k, v[4] AS temperature, v[5] AS humidity,
           v[6] AS ph, v[7] AS rainfall, if(status = 'ok', nullif(crop, ''), NULL) AS label
    FROM judged
)"""

LAB_FILE_LINES = (
    f"WITH files AS (FROM sample_files), {_LAB_LINES_CTE} SELECT * FROM lab_lines"
)

REFRESHED_REQUIREMENTS = f"""
WITH files AS (SELECT min(file_id) AS file_id, content FROM sample_files GROUP BY content), {_LAB_LINES_CTE},
merged AS (
    SELECT true AS old, label, {MEASUREMENT_COLUMNS_SQL} FROM soil_samples
    UNION ALL SELECT false, label, {MEASUREMENT_COLUMNS_SQL} FROM lab_lines WHERE status = 'ok'
)
SELECT label AS crop, measurement, count(reading) FILTER (old) AS old_values,
       count(reading) FILTER (NOT old) AS new_values, avg(reading) FILTER (old) AS old_mean,
       avg(reading) AS mean, min(reading) AS minimum, max(reading) AS maximum, stddev_samp(reading) AS std
FROM (SELECT old, label, {UNPIVOT_MEASUREMENTS_SQL} FROM merged WHERE label IS NOT NULL) GROUP BY ALL
"""
