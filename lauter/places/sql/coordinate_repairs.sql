-- The misplaced points that a change of sign or a swap brings within 800 km of their state's median.
-- uses: cleaned_records, usable_points
WITH centres AS (
    SELECT state_province, median(latitude) AS centre_north, median(longitude) AS centre_east
    FROM usable_points GROUP BY state_province
), readings AS (
    SELECT *, unnest([
        {slip: 'none', north: latitude, east: longitude},
        {slip: 'latitude_sign', north: -latitude, east: longitude},
        {slip: 'longitude_sign', north: latitude, east: -longitude},
        {slip: 'both_signs', north: -latitude, east: -longitude},
        {slip: 'swapped', north: longitude, east: latitude}
    ], recursive := true)
    FROM cleaned_records JOIN centres USING (state_province)
), measured AS (
    SELECT *, CASE WHEN abs(north) <= 90 AND abs(east) <= 180 THEN 2 * 6371 * asin(least(1, sqrt(
        sin(radians(centre_north - north) / 2) ** 2
        + cos(radians(north)) * cos(radians(centre_north))
          * sin(radians(centre_east - east) / 2) ** 2
    ))) END AS distance_km
    FROM readings
)
SELECT brewery_id, state_province AS state, latitude, longitude, slip,
       north AS repaired_latitude, east AS repaired_longitude, distance_km
FROM measured
WHERE distance_km <= 800
QUALIFY row_number() OVER (PARTITION BY brewery_id ORDER BY slip <> 'none', distance_km, slip) = 1
    AND slip <> 'none'
