-- The cleaned rows whose id has later raw rows.
-- uses: cleaned_records
SELECT brewery_id, brewery_name, c.state_province, c.ingestion_timestamp AS kept_at,
       max(r.ingestion_timestamp) AS newest_at,
       count(*) FILTER (name IS NULL) AS newer_nameless, count(name) AS newer_not_us
FROM cleaned_records c
JOIN raw_breweries r ON id = brewery_id AND r.ingestion_timestamp > c.ingestion_timestamp
GROUP BY ALL
