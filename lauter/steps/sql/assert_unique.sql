-- The ids that arrived more than once.
SELECT 'id' AS column_name, id AS value, count(*) AS row_count
FROM raw_arrivals
GROUP BY id
HAVING count(id) > 1
