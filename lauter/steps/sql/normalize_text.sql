-- Each raw row's category, normalized.
SELECT id, ingestion_timestamp, brewery_type, lower(strip(brewery_type)) AS category FROM raw_breweries
