-- The raw table after loading 2026-05-05.
-- uses: file_records
SELECT * EXCLUDE (file_path, run_date, feed_id, written_at, record_no),
       TIMESTAMPTZ '2026-05-08 06:00:00+00' AS ingestion_timestamp
FROM file_records
WHERE run_date = DATE '2026-05-05'
