-- The violations of the consistency rules, and one rule that cannot run.
-- uses: staged_records, cleaned_records, state_stats
WITH counted(assertion_name, failures) AS (
    SELECT 'no_duplicate_ids', count(*)
    FROM (SELECT 1 FROM cleaned_records GROUP BY brewery_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'coordinates_paired', count(*) FROM staged_records
    WHERE (latitude IS NULL) <> (longitude IS NULL)
    UNION ALL
    SELECT 'state_fields_agree', count(*) FROM cleaned_records WHERE state_province <> deprecated_state
    UNION ALL
    SELECT 'raw_ids_cleaned', count(DISTINCT id)
    FROM raw_breweries ANTI JOIN cleaned_records ON id = brewery_id
    UNION ALL
    SELECT 'categories_add_up', count(*) FROM state_stats
    WHERE list_sum([*COLUMNS('_breweries$')]) <> 2 * total_breweries
    UNION ALL
    SELECT 'totals_match_cleaned', count(*) FROM state_stats
    WHERE total_breweries <> (SELECT count(*) FROM cleaned_records WHERE state_province = state)
    UNION ALL
    SELECT 'rating_present', NULL
)
SELECT *, if(failures IS NULL, 'error', if(failures = 0, 'passed', 'failed')) AS status FROM counted
