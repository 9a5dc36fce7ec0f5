-- Each snapshot file's verdict.
-- uses: checked_files
SELECT file_path, run_date, feed_id, verdict, size_bytes, element_count, bad_elements FROM checked_files
