-- The records of all accepted files, stamped with their file's time.
-- uses: file_records
SELECT file_path, record_no, * EXCLUDE (file_path, record_no, feed_id, written_at),
       written_at AS ingestion_timestamp
FROM file_records
