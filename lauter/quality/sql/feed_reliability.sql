-- Each feed's failed scans, rejected files and undelivered dates.
-- uses: page_scan_outcomes, checked_files
WITH each_try AS (
    SELECT feed_id, run_date, attempt, outcome AS ending, outcome = 'complete' AS worked
    FROM page_scan_outcomes
    UNION ALL
    SELECT feed_id, run_date, 1, verdict, accepted FROM checked_files
)
SELECT feed_id,
       count(DISTINCT run_date) AS run_dates,
       run_dates - count(DISTINCT run_date) FILTER (worked) AS failed_dates,
       count(*) AS tries,
       count(*) FILTER (NOT worked) AS failed_tries,
       last(ending ORDER BY run_date, attempt, ending) FILTER (NOT worked) AS last_fault,
       max(run_date) FILTER (worked) AS last_delivered,
       last_delivered IS DISTINCT FROM max(run_date) AS is_failing
FROM each_try
GROUP BY feed_id
