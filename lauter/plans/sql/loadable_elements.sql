-- The landed elements of the feeds that landed nothing but objects.
-- uses: landed_elements
SELECT run_date, run_date::TIMESTAMP AS ingestion_timestamp, element
FROM landed_elements
QUALIFY bool_and(json_type(element) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY feed_id, run_date)
