-- The pages landed for 2026-05-08.
-- uses: classified_pages, page_scan_outcomes
SELECT feed_id, page,
       (sum(len(elements)) OVER (PARTITION BY feed_id ORDER BY page) - len(elements))::BIGINT
           AS records_before,
       regexp_replace(body, '[\r\n]', '', 'g') AS content
FROM classified_pages JOIN page_scan_outcomes USING (feed_id, run_date, attempt)
WHERE run_date = DATE '2026-05-08' AND landed AND page BETWEEN 1 AND stop_page
