-- The rows of the raw, staged and cleaned layers under common column names.
-- uses: staged_records, cleaned_records
SELECT 'raw' AS layer, * RENAME (id AS brewery_id, name AS brewery_name) FROM raw_breweries
UNION ALL BY NAME SELECT 'staged' AS layer, * EXCLUDE (longitude, latitude) FROM staged_records
UNION ALL BY NAME SELECT 'cleaned' AS layer, * EXCLUDE (longitude, latitude) FROM cleaned_records
