-- Each state's coordinates by grade.
-- uses: cleaned_records, state_stats
WITH graded AS (
    SELECT state_province AS state, count(*) FILTER (NOT has_coordinates) AS missing_count,
           count(*) FILTER (has_coordinates AND NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180))
               AS invalid_count,
           count(*) FILTER (latitude = 0 AND longitude = 0) AS origin_count,
           count(*) - missing_count - invalid_count - origin_count AS usable_count
    FROM cleaned_records GROUP BY state_province
)
SELECT state, total_breweries, missing_count, invalid_count, origin_count, usable_count, pct_with_coordinates,
       round((100 * (usable_count / total_breweries))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_usable
FROM state_stats JOIN graded USING (state)
