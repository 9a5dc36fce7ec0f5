-- Per load and column, the listings whose value differs from that in their previous load.
WITH records AS (
    SELECT DISTINCT ON (id, ingestion_timestamp) * FROM raw_breweries WHERE id IS NOT NULL
    ORDER BY ALL NULLS LAST
), steps AS (
    SELECT *, lag(value) OVER timeline AS old_value
    FROM records UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (id, ingestion_timestamp)))
    )
    WINDOW timeline AS (PARTITION BY id, column_name ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER timeline > 1
)
SELECT ingestion_timestamp, column_name,
       count(*) AS compared_count,
       count(*) FILTER (old_value <> value) AS changed_count,
       count(old_value) FILTER (value IS NULL) AS lost_count,
       count(value) FILTER (old_value IS NULL) AS gained_count,
       100 * count(*) FILTER (old_value IS DISTINCT FROM value) / count(*) AS differing_percent
FROM steps
GROUP BY ingestion_timestamp, column_name
