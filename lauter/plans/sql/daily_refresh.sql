-- The summary that the daily job publishes, and its verdict.
-- uses: refreshed_raw AS raw_breweries, state_stats, assertion_summary, validate_raw_table
SELECT *,
       CASE WHEN NOT (SELECT bool_and(passed) FROM assertion_summary) THEN 'assertions_failed'
            WHEN NOT (SELECT bool_and(success) FROM validate_raw_table) THEN 'expectations_failed'
            ELSE 'passed' END AS run_status
FROM state_stats
