-- Dense groups of breweries within 0.5 km of one another.
-- uses: usable_points, close_pairs
WITH RECURSIVE walks AS (
    SELECT brewery_id, other_id FROM close_pairs WHERE km <= 0.5
), cores AS (
    SELECT brewery_id FROM walks GROUP BY brewery_id HAVING count(*) >= 3
), reached (start, brewery_id) AS (
    SELECT brewery_id, brewery_id FROM cores
    UNION
    SELECT start, other_id FROM reached JOIN cores USING (brewery_id) JOIN walks USING (brewery_id)
), districts AS (
    SELECT brewery_id, min(start) AS district_id FROM reached GROUP BY brewery_id
)
SELECT brewery_id, count(other_id) AS neighbour_count,
       CASE WHEN neighbour_count >= 3 THEN 'core' WHEN district_id IS NOT NULL THEN 'border'
            ELSE 'alone' END AS district_role,
       district_id
FROM usable_points LEFT JOIN walks USING (brewery_id) LEFT JOIN districts USING (brewery_id)
WHERE brewery_id IS NOT NULL
GROUP BY brewery_id, district_id
