-- The loads that hold and that miss each id.
-- uses: numbered_loads
WITH seen AS (
    SELECT *, load_no - lag(load_no) OVER (PARTITION BY id ORDER BY load_no) - 1 AS gap
    FROM (SELECT DISTINCT id, ingestion_timestamp FROM raw_breweries WHERE id IS NOT NULL)
    JOIN numbered_loads USING (ingestion_timestamp)
)
SELECT id, min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
       count(*) AS loads_seen, max(load_no) - min(load_no) + 1 - count(*) AS loads_missed,
       coalesce(max(gap), 0) AS longest_gap,
       (SELECT count(*) FROM numbered_loads) - max(load_no) AS loads_since
FROM seen
GROUP BY id
