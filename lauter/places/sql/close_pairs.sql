-- Each pair of breweries at most 10 km apart, in both orders. A tenth of a degree north is 11 km.
-- uses: usable_points
SELECT a.brewery_id, b.brewery_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * sin(radians(b.longitude - a.longitude) / 2) ** 2
       ))) AS km
FROM usable_points a
JOIN usable_points b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
WHERE a.brewery_id <> b.brewery_id AND km <= 10
