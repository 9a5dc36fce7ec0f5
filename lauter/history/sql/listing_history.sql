-- Each id's runs of equal sightings.
-- uses: cleaned_by_load
WITH marked AS (
    SELECT *, [brewery_name, brewery_type, address_1, city, state_province, website_url] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY brewery_id ORDER BY ingestion_timestamp)
               AS is_new
    FROM cleaned_by_load WHERE brewery_id IS NOT NULL
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY brewery_id ORDER BY ingestion_timestamp))::INT AS version_no
    FROM marked
), runs AS (
    SELECT brewery_id, version_no, brewery_name, brewery_type, address_1, city, state_province,
           website_url, min(ingestion_timestamp) AS valid_from, count(*) AS sightings
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (sightings),
       lead(valid_from) OVER (PARTITION BY brewery_id ORDER BY version_no) AS valid_to, sightings
FROM runs
