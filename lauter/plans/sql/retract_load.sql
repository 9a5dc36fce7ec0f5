-- What each brewery of the latest load falls back to without it.
-- uses: ordered_records, cleaned_records
WITH latest AS (
    SELECT max(ingestion_timestamp) FROM raw_breweries
), restored AS (
    SELECT * EXCLUDE (country_key, precedence) FROM ordered_records
    WHERE country_key = 'united states' AND ingestion_timestamp < (FROM latest)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY brewery_id)
), unchanged AS (
    SELECT * EXCLUDE (ingestion_timestamp) FROM cleaned_records
    INTERSECT
    SELECT * EXCLUDE (ingestion_timestamp) FROM restored
)
SELECT c.brewery_id,
       CASE WHEN r.loaded_at IS NULL THEN 'removed' WHEN u.loaded_at IS NULL THEN 'reverted'
            ELSE 'same_values' END AS effect,
       c.state_province AS withdrawn_state, c.brewery_type AS withdrawn_type,
       r.state_province AS restored_state, r.brewery_type AS restored_type,
       r.ingestion_timestamp AS restored_from
FROM cleaned_records c
LEFT JOIN restored r ON c.brewery_id IS NOT DISTINCT FROM r.brewery_id
LEFT JOIN unchanged u ON c.brewery_id IS NOT DISTINCT FROM u.brewery_id
WHERE c.ingestion_timestamp = (FROM latest)
