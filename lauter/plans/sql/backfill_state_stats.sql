-- The state summary of each run date.
-- uses: raw_by_run_date AS raw_breweries, state_stats_by_load
SELECT ingestion_timestamp::DATE AS run_date, * EXCLUDE (ingestion_timestamp) FROM state_stats_by_load
