-- The raw suite's results for each load.
-- uses: raw_suite_results
SELECT strftime(make_timestamp(epoch_us(ingestion_timestamp)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS run_id,
       * EXCLUDE (ingestion_timestamp, success_percent)
FROM raw_suite_results
WHERE ingestion_timestamp IS NOT NULL
