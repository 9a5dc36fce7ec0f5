-- All raw rows, typed and renamed.
SELECT * RENAME (
    id AS brewery_id, name AS brewery_name, state AS deprecated_state, street AS deprecated_street
)
FROM (
    SELECT * REPLACE (lower(brewery_type) AS brewery_type, try_cast(longitude AS DOUBLE) AS longitude,
                      try_cast(latitude AS DOUBLE) AS latitude)
    FROM raw_breweries
)
