-- The fields and JSON kinds of each date's accepted files.
-- uses: file_elements
WITH fields AS (
    SELECT run_date, feed_id, count(*) OVER (PARTITION BY run_date) AS objects, element,
           unnest(json_keys(element)) AS field_name
    FROM file_elements
), counted AS (
    SELECT run_date, field_name,
           CASE json_type(element, '/' || field_name)
               WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
           END AS json_kind,
           count(*) AS record_count, count(DISTINCT feed_id) AS feed_count,
           100 * count(*) / max(objects) AS record_percent
    FROM fields GROUP BY ALL
)
SELECT *,
       field_name IN (SELECT column_name FROM (DESCRIBE raw_breweries) WHERE column_type = 'VARCHAR')
           AS is_loaded,
       min(run_date) OVER (PARTITION BY field_name, json_kind) AS first_seen
FROM counted
