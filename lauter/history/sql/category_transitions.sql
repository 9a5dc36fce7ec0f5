-- Changes of category between successive sightings.
-- uses: cleaned_by_load
SELECT state_province AS state, from_type, brewery_type AS to_type, count(*) AS transition_count,
       count(DISTINCT brewery_id) AS brewery_count, max(ingestion_timestamp) AS last_at
FROM (
    SELECT *, lag(brewery_type) OVER (PARTITION BY brewery_id ORDER BY ingestion_timestamp) AS from_type
    FROM cleaned_by_load WHERE brewery_id IS NOT NULL AND brewery_type IS NOT NULL
)
WHERE from_type <> brewery_type
GROUP BY ALL
