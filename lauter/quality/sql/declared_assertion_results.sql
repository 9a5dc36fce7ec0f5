-- The failures of each declared assertion.
-- uses: staged_records, cleaned_records, state_stats, layer_values
WITH known AS (
    SELECT 'raw' AS layer, column_name, column_type FROM (DESCRIBE FROM raw_breweries)
    UNION ALL SELECT 'staged', column_name, column_type FROM (DESCRIBE FROM staged_records)
    UNION ALL SELECT 'cleaned', column_name, column_type FROM (DESCRIBE FROM cleaned_records)
    UNION ALL SELECT 'summary', column_name, column_type FROM (DESCRIBE FROM state_stats)
)
SELECT assertion_id, layer, column_name, check_name,
       sum(CASE
           WHEN column_type IS NULL THEN NULL
           WHEN check_name = 'not_null' THEN if(value IS NULL, coalesce(row_count, 0), 0)
           WHEN check_name = 'unique' THEN if(value IS NOT NULL AND row_count > 1, 1, 0)
           WHEN check_name = 'no_duplicate_keys' THEN if(row_count > 1, 1, 0)
           WHEN check_name = 'accepted_values' AND accepted IS NOT NULL AND column_type = 'VARCHAR'
               THEN if(value IS NULL OR list_contains(accepted, value), 0, 1)
       END)::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'passed' WHEN failures > 0 THEN 'failed' ELSE 'invalid' END AS status
FROM declared_assertions
LEFT JOIN known USING (layer, column_name)
LEFT JOIN layer_values USING (layer, column_name)
GROUP BY assertion_id, layer, column_name, check_name
