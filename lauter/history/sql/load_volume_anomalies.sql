-- Each load's size against the median of the five before it.
-- uses: numbered_loads
SELECT ingestion_timestamp, row_count,
       median(row_count) OVER (ORDER BY load_no ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS baseline,
       100 * (row_count - baseline) / baseline AS deviation_percent,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN deviation_percent < -20 THEN 'low'
            WHEN deviation_percent > 20 THEN 'high' ELSE 'normal' END AS verdict,
       row_count BETWEEN 7000 AND 15000 AS within_fixed_bounds
FROM numbered_loads
