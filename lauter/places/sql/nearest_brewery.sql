-- Each brewery's neighbours within 10 km.
-- uses: usable_points, close_pairs
SELECT brewery_id, count(other_id) AS neighbour_count,
       any_value(other_id ORDER BY km, other_id) AS nearest_id, min(km) AS nearest_km
FROM usable_points LEFT JOIN close_pairs USING (brewery_id)
WHERE brewery_id IS NOT NULL
GROUP BY brewery_id
