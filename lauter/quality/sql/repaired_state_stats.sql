-- The summary of the repaired rows beside the published totals.
-- uses: cleaned_records, repaired_records AS placed, summary_measures
SELECT *, total_breweries - published_total AS gain
FROM (
    SELECT *, (SELECT count(*) FROM cleaned_records
               WHERE lower(strip(state_province)) = repaired.state) AS published_total
    FROM summary_measures repaired
)
