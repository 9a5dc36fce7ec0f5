-- The failures of the twelve assertions.
-- uses: accepted_types, layer_values
WITH assertions (layer, check_name, column_name) AS (
    VALUES ('raw', 'not_null', 'id'), ('raw', 'not_null', 'name'),
           ('staged', 'not_null', 'brewery_id'), ('staged', 'not_null', 'brewery_name'),
           ('staged', 'accepted_values', 'brewery_type'),
           ('cleaned', 'not_null', 'brewery_id'), ('cleaned', 'unique', 'brewery_id'),
           ('cleaned', 'not_null', 'brewery_name'), ('cleaned', 'accepted_values', 'brewery_type'),
           ('cleaned', 'no_duplicate_keys', 'brewery_id'),
           ('summary', 'not_null', 'state'), ('summary', 'not_null', 'total_breweries')
)
SELECT layer, check_name, column_name,
       coalesce(sum(CASE check_name
           WHEN 'not_null' THEN if(value IS NULL, row_count, 0)
           WHEN 'accepted_values' THEN if(value IS NOT NULL AND category IS NULL, 1, 0)
           WHEN 'unique' THEN if(value IS NOT NULL AND row_count > 1, 1, 0)
           WHEN 'no_duplicate_keys' THEN if(row_count > 1, 1, 0)
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM assertions
LEFT JOIN layer_values USING (layer, column_name)
LEFT JOIN accepted_types ON value = category
GROUP BY layer, check_name, column_name
