-- The median point of its postal area, or else of its city, for each brewery without a usable one.
-- uses: cleaned_records, usable_points, coordinate_outliers
WITH keyed AS (
    SELECT brewery_id, latitude, longitude,
           nullif(lower(strip(state_province)), '') AS state_key,
           unnest(['postal_code', 'city']) AS kind,
           unnest([nullif(regexp_extract(strip(postal_code), '^[0-9]{5}'), '00000'),
                   lower(strip(city))]) AS area,
           EXISTS (FROM usable_points u WHERE u.brewery_id IS NOT DISTINCT FROM c.brewery_id) AS usable,
           EXISTS (FROM coordinate_outliers o WHERE o.brewery_id IS NOT DISTINCT FROM c.brewery_id) AS far
    FROM cleaned_records c
), donors AS (
    SELECT state_key, kind, area, count(*) AS n, median(latitude) AS north, median(longitude) AS east
    FROM keyed WHERE usable AND NOT far AND area <> '' GROUP BY ALL
)
SELECT brewery_id, if(n IS NULL, 'none', kind) AS basis, coalesce(n, 0) AS donor_count,
       north AS estimated_latitude, east AS estimated_longitude
FROM keyed LEFT JOIN donors USING (state_key, kind, area)
WHERE NOT usable
QUALIFY row_number() OVER (PARTITION BY brewery_id ORDER BY n IS NULL, kind DESC) = 1
