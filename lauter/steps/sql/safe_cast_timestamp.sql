-- Each accepted record's update time.
-- uses: record_update_times
SELECT file_path, record_no, updated_at, instant FROM record_update_times
