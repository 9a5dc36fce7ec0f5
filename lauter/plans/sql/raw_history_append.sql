-- All dates' raw rows, after the earliest date was loaded again.
-- uses: file_records
SELECT * EXCLUDE (file_path, feed_id, written_at, record_no),
       if(run_date = (SELECT min(run_date) FROM snapshot_files),
          TIMESTAMPTZ '2026-05-08 06:00:00+00',
          (run_date || ' 06:00:00+00')::TIMESTAMPTZ) AS ingestion_timestamp
FROM file_records
