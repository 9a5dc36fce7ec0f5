-- The ids that differ between 2026-05-04 and 2026-05-05.
-- uses: checked_files, file_records
WITH dated AS (
    SELECT run_date, id, struct_pack(*COLUMNS(* EXCLUDE (
               file_path, run_date, feed_id, written_at, record_no, id
           ))) AS record
    FROM file_records
    WHERE id IS NOT NULL AND feed_id IN (
        SELECT feed_id FROM checked_files
        WHERE accepted AND run_date IN (DATE '2026-05-04', DATE '2026-05-05')
        GROUP BY feed_id HAVING count(DISTINCT run_date) = 2
    )
), paired AS (
    SELECT id, to_json(min(record) FILTER (run_date = DATE '2026-05-04')) AS a,
           to_json(min(record) FILTER (run_date = DATE '2026-05-05')) AS b
    FROM dated GROUP BY id
)
SELECT id, CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN array_to_string(
           list_filter(json_keys(a), lambda k: (a ->> k) IS DISTINCT FROM (b ->> k)), ','
       ) END AS changed_columns,
       a ->> 'name' AS old_name, b ->> 'name' AS new_name
FROM paired
WHERE a IS DISTINCT FROM b
