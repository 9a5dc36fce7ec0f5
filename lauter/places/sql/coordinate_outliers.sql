-- The breweries more than 800 km from their state's median point.
-- uses: usable_points
SELECT brewery_id, state_province AS state, latitude, longitude,
       median(latitude) OVER own_state AS median_latitude,
       median(longitude) OVER own_state AS median_longitude,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(median_latitude - latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(median_latitude))
             * sin(radians(median_longitude - longitude) / 2) ** 2
       ))) AS distance_km
FROM usable_points
WHERE state_province IS NOT NULL
WINDOW own_state AS (PARTITION BY state_province)
QUALIFY distance_km > 800
