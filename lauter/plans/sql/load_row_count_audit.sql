-- Records read and rows stored when each run date is loaded in turn.
-- uses: checked_files
WITH dates AS (
    SELECT run_date, count(*) AS file_count, count(*) FILTER (NOT accepted) AS rejected_files,
           sum(if(accepted, element_count, 0))::BIGINT AS records_read
    FROM checked_files GROUP BY run_date
), loads AS (
    SELECT *, coalesce(last_value(if(rejected_files < file_count, records_read, NULL) IGNORE NULLS)
                       OVER (ORDER BY run_date), 0) AS rows_after
    FROM dates
)
SELECT * EXCLUDE (rows_after), lag(rows_after, 1, 0) OVER (ORDER BY run_date) AS rows_before,
       rows_after, rows_after = records_read AS counts_match
FROM loads
