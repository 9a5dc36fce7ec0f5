-- What each feed has landed for each run date.
-- uses: page_scan_outcomes
SELECT feed_id, run_date, count(*) AS attempt_count, max(attempt) FILTER (landed) AS landed_attempt,
       max(stop_page - 1) FILTER (landed)::BIGINT AS page_count,
       max(record_count) FILTER (landed) AS record_count
FROM page_scan_outcomes
GROUP BY feed_id, run_date
