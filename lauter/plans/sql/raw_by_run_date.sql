-- The snapshot files' records as raw rows, with one load per run date.
-- uses: file_records
SELECT *, run_date::TIMESTAMP AS ingestion_timestamp FROM file_records
