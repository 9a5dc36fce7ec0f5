-- The ids that one load holds several times.
SELECT ingestion_timestamp, id AS brewery_id, count(*) AS brewery_count,
       count(DISTINCT whole_row) AS variant_count
FROM raw_breweries whole_row
GROUP BY ALL
HAVING count(*) > 1
