-- How each feed fares on each date with up to three tries, five minutes apart.
-- uses: page_scan_outcomes
WITH wanted AS (
    SELECT run_date, feed_id, unnest([1, 2, 3]) AS attempt
    FROM (SELECT DISTINCT run_date, feed_id FROM api_pages)
), tries AS (
    SELECT run_date, feed_id, attempt, coalesce(outcome, 'missing_page') AS ending, record_count
    FROM wanted LEFT JOIN page_scan_outcomes USING (run_date, feed_id, attempt)
    QUALIFY attempt <= min(if(outcome = 'complete', attempt, 3)) OVER (PARTITION BY run_date, feed_id)
)
SELECT run_date, feed_id, if(bool_or(ending = 'complete'), 'landed', 'failed') AS status,
       count(*)::INT AS try_count, string_agg(ending, ',' ORDER BY attempt) AS outcomes,
       300 * (count(*) - 1) AS waited_seconds,
       max(record_count) FILTER (ending = 'complete') AS landed_records
FROM tries
GROUP BY run_date, feed_id
