-- The loads in time order.
SELECT ingestion_timestamp, count(*) AS row_count,
       row_number() OVER (ORDER BY ingestion_timestamp) AS load_no
FROM raw_breweries
GROUP BY ingestion_timestamp
