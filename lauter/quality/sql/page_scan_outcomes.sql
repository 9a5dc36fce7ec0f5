-- Where and why each scan of a feed ended.
-- uses: classified_pages
WITH expected AS (
    SELECT feed_id, run_date, attempt, unnest(generate_series(1, count(*) + 1))::INT AS page
    FROM classified_pages GROUP BY feed_id, run_date, attempt
), stops AS (
    SELECT feed_id, run_date, attempt, page AS stop_page,
           if(fetched_at IS NULL, 'missing_page', coalesce(fault, 'complete')) AS outcome
    FROM expected LEFT JOIN classified_pages USING (feed_id, run_date, attempt, page)
    WHERE coalesce(len(elements), 0) = 0
    QUALIFY page = min(page) OVER (PARTITION BY feed_id, run_date, attempt)
)
SELECT feed_id, run_date, attempt, outcome, stop_page,
       sum(if(page BETWEEN 1 AND stop_page - 1, len(elements), 0))::BIGINT AS record_count,
       count(*) FILTER (page BETWEEN 1 AND stop_page - 1 AND len(elements) < 200) AS short_pages,
       count(*) FILTER (page > stop_page) AS ignored_pages,
       attempt IS NOT DISTINCT FROM
           max(if(outcome = 'complete', attempt, NULL)) OVER (PARTITION BY feed_id, run_date) AS landed
FROM stops JOIN classified_pages USING (feed_id, run_date, attempt)
GROUP BY feed_id, run_date, attempt, outcome, stop_page
