-- The records landed for 2026-05-08.
-- uses: landed_elements
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY page, place) AS record_no, page,
       element ->> '$.id' AS id, coalesce(element::VARCHAR, 'null') AS record_json
FROM landed_elements
WHERE run_date = DATE '2026-05-08'
