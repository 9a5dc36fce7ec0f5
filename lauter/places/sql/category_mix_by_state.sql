-- Every state's count of every category.
-- uses: accepted_types, cleaned_records
WITH offered AS (
    SELECT state_province AS state,
           coalesce(category, if(brewery_type IS NULL, 'missing', 'other')) AS own,
           unnest((SELECT list(category) || ['missing', 'other'] FROM accepted_types)) AS category
    FROM cleaned_records LEFT JOIN accepted_types ON brewery_type = category
    WHERE state_province IS NOT NULL
), counted AS (
    SELECT state, category, count(*) FILTER (own = category) AS brewery_count, count(*) AS total
    FROM offered GROUP BY ALL
)
SELECT state, category, brewery_count, 100 * brewery_count / total AS state_percent,
       100 * sum(brewery_count) OVER nation / sum(total) OVER nation AS national_percent
FROM counted
WINDOW nation AS (PARTITION BY category)
