-- Each id's winning United States row within each load.
-- uses: ordered_records
SELECT * EXCLUDE (country_key, precedence)
FROM ordered_records
WHERE country_key = 'united states'
QUALIFY precedence = min(precedence) OVER (PARTITION BY ingestion_timestamp, brewery_id)
