-- Each raw row's coordinates as numbers.
SELECT id, ingestion_timestamp, try_cast(longitude AS DOUBLE) AS longitude,
       try_cast(latitude AS DOUBLE) AS latitude
FROM raw_breweries
