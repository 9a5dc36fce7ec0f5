-- Each stored suite's verdict and counts.
-- uses: suite_results
WITH counted AS (
    SELECT suite_file, count(*) AS evaluated, count(*) FILTER (success) AS successful
    FROM suite_results GROUP BY suite_file
)
SELECT suite_file,
       CASE WHEN evaluated IS NULL THEN 'invalid' WHEN successful = evaluated THEN 'passed'
            ELSE 'failed' END AS status,
       CASE WHEN evaluated > 0
            THEN coalesce(content ->> 'expectation_suite_name', 'breweries_suite')
       END AS expectation_suite_name,
       evaluated AS evaluated_expectations, successful AS successful_expectations,
       evaluated - successful AS unsuccessful_expectations,
       100 * successful / evaluated AS success_percent
FROM expectation_suites LEFT JOIN counted USING (suite_file)
