-- Which file each feed serves when only files that pass the raw suite are published.
-- uses: accepted_types, file_records
WITH passing AS (
    SELECT file_path, count(*) AS row_count
    FROM file_records LEFT JOIN accepted_types ON brewery_type = category
    GROUP BY file_path
    HAVING count(*) <= 15000 AND count(id) = count(*) AND count(name) = count(*)
       AND count(category) = count(brewery_type)
)
SELECT feed_id, max(run_date) AS latest_date, count(*) - count(row_count) AS failed_files,
       max(run_date) FILTER (row_count > 0) AS published_date,
       coalesce(arg_max(row_count, run_date), 0) AS published_rows,
       published_date IS NOT DISTINCT FROM latest_date AS is_current
FROM snapshot_files LEFT JOIN passing USING (file_path)
GROUP BY feed_id
