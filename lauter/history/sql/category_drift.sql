-- The distance between successive loads' mixes of values.
-- uses: numbered_loads
WITH shares AS (
    SELECT load_no, column_name, [value] AS boxed, count(*) / max(row_count) AS share
    FROM raw_breweries UNPIVOT INCLUDE NULLS (value FOR column_name IN (brewery_type, country, state_province))
    JOIN numbered_loads USING (ingestion_timestamp)
    GROUP BY ALL
), earlier AS (
    SELECT load_no + 1 AS load_no, column_name, boxed, share AS earlier_share FROM shares
), steps AS (
    SELECT load_no, ingestion_timestamp, lag(ingestion_timestamp) OVER (ORDER BY load_no) AS previous_load
    FROM numbered_loads
)
SELECT ingestion_timestamp, column_name, previous_load,
       sum(abs(coalesce(share, 0) - coalesce(earlier_share, 0))) / 2 AS drift,
       count(*) FILTER (earlier_share IS NULL) AS new_values,
       count(*) FILTER (share IS NULL) AS vanished_values
FROM shares FULL JOIN earlier USING (load_no, column_name, boxed) JOIN steps USING (load_no)
WHERE previous_load IS NOT NULL
GROUP BY ALL
