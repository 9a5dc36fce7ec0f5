-- The objects of all accepted snapshot files.
-- uses: checked_files
SELECT file_path, run_date, feed_id, written_at,
       generate_subscripts(elements, 1) AS record_no, unnest(elements) AS element
FROM checked_files
WHERE accepted
