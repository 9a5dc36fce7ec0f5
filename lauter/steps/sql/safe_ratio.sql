-- Rows in planning per closed row, by city.
SELECT state_province, city, count(*) FILTER (brewery_type = 'planning') AS planning,
       count(*) FILTER (brewery_type = 'closed') AS closed, planning / nullif(closed, 0) AS ratio
FROM raw_breweries
GROUP BY state_province, city
