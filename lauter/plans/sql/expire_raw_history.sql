-- Per load, the rows that stay and that go to the archive after a week.
WITH marked AS (
    SELECT id, ingestion_timestamp,
           ingestion_timestamp < max(ingestion_timestamp) OVER () - INTERVAL 168 HOUR AS is_expired,
           name IS NOT NULL AND coalesce(lower(strip(country)) = 'united states', false) AS eligible
    FROM raw_breweries
), judged AS (
    SELECT *, NOT is_expired OR eligible AND ingestion_timestamp =
                  max(ingestion_timestamp) OVER (PARTITION BY id, eligible) AS stays
    FROM marked
)
SELECT ingestion_timestamp, is_expired, count(*) AS raw_rows, count(*) FILTER (stays) AS kept_rows,
       count(*) FILTER (NOT stays) AS archived_rows
FROM judged
GROUP BY ingestion_timestamp, is_expired
