-- Named raw rows, typed and renamed.
SELECT id AS brewery_id, name AS brewery_name, lower(brewery_type) AS brewery_type,
       address_1, address_2, address_3, city, state_province, postal_code, country,
       try_cast(longitude AS DOUBLE) AS longitude, try_cast(latitude AS DOUBLE) AS latitude,
       phone, website_url, state AS deprecated_state, street AS deprecated_street,
       ingestion_timestamp, TIMESTAMPTZ '2026-05-08 12:00:00+00' AS loaded_at
FROM raw_breweries
WHERE name IS NOT NULL
