-- The records of each feed's latest accepted file.
-- uses: checked_files, file_records
SELECT feed_id, record_no, * EXCLUDE (feed_id, record_no, file_path, written_at)
FROM file_records r
WHERE run_date = (SELECT max(run_date) FROM checked_files WHERE accepted AND feed_id = r.feed_id)
