-- The raw suite's results for the whole table.
-- uses: raw_suite_results
SELECT * EXCLUDE (ingestion_timestamp) FROM raw_suite_results WHERE ingestion_timestamp IS NULL
