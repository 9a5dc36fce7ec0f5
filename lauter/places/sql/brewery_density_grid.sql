-- The occupied map cells at three zoom levels.
-- uses: usable_points
WITH cells AS (
    SELECT *, floor(latitude * cells_per_degree)::INT AS cell_y,
           floor(longitude * cells_per_degree)::INT AS cell_x,
           count(*) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, brewery_type) AS alike
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM usable_points)
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS brewery_count, avg(latitude) AS mean_latitude,
       avg(longitude) AS mean_longitude,
       any_value(brewery_type ORDER BY alike DESC, brewery_type) AS top_type
FROM cells
GROUP BY ALL
