-- Ids on two or more pages of a landed scan.
-- uses: landed_elements
SELECT run_date, feed_id, element ->> '$.id' AS id, count(*) AS occurrences,
       count(DISTINCT page) AS page_count, min(page) AS first_page, max(page) AS last_page
FROM landed_elements
WHERE id IS NOT NULL
GROUP BY ALL
HAVING page_count > 1
