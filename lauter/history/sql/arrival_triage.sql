-- Each arrival against the stored rows of its id.
WITH compared AS (
    SELECT (SELECT max(ingestion_timestamp) FROM raw_breweries kept
            WHERE kept.id IS NOT DISTINCT FROM arrival.id) AS stored_at,
           to_json(arrival) IN (SELECT to_json(kept) FROM raw_breweries kept) AS is_stored,
           *
    FROM raw_arrivals arrival
)
SELECT CASE WHEN is_stored THEN 'replay'
            WHEN stored_at IS NULL THEN 'new_listing'
            WHEN ingestion_timestamp > stored_at THEN 'update'
            WHEN ingestion_timestamp = stored_at THEN 'tie'
            ELSE 'late' END AS verdict,
       * EXCLUDE (is_stored)
FROM compared
