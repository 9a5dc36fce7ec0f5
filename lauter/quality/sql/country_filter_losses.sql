-- What the country filter keeps and loses per country.
-- uses: staged_records, cleaned_records
SELECT country_key, country_key IS NOT DISTINCT FROM 'united states' AS is_kept,
       count(*) AS staged_rows, count(DISTINCT s.country) AS spelling_count,
       count(DISTINCT s.brewery_id) AS id_count,
       count(DISTINCT s.brewery_id) FILTER (c.brewery_id IS NULL) AS lost_ids
FROM (SELECT *, lower(strip(country)) AS country_key FROM staged_records) s
LEFT JOIN cleaned_records c ON s.brewery_id = c.brewery_id
GROUP BY country_key
