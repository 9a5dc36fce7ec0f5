-- The array elements that each feed lands, for all run dates.
-- uses: classified_pages, page_scan_outcomes
SELECT feed_id, run_date, page, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
FROM classified_pages JOIN page_scan_outcomes USING (feed_id, run_date, attempt)
WHERE landed AND page BETWEEN 1 AND stop_page
