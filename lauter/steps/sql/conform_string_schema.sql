-- All accepted records as text columns.
-- uses: file_records
SELECT * EXCLUDE (run_date, feed_id, written_at) FROM file_records
