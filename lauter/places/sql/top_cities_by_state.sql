-- Each state's five largest cities.
-- uses: cleaned_records
WITH cities AS (
    SELECT state_province AS state, lower(strip(city)) AS city_key, count(*) AS brewery_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY state_province) AS state_percent
    FROM cleaned_records WHERE state_province IS NOT NULL GROUP BY state_province, city_key
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY brewery_count DESC, city_key)::INT AS city_rank,
       city_key, brewery_count, state_percent
FROM cities
WHERE city_key <> ''
QUALIFY city_rank <= 5
