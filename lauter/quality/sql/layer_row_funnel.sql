-- What became of each load's rows.
-- uses: ordered_records
WITH fates AS (
    SELECT ingestion_timestamp, 'no_name' AS fate FROM raw_breweries WHERE name IS NULL
    UNION ALL
    SELECT ingestion_timestamp,
           CASE WHEN country_key IS DISTINCT FROM 'united states' THEN 'not_us'
                WHEN precedence > min(precedence) OVER (PARTITION BY brewery_id, country_key)
                    THEN 'superseded'
                WHEN state_province IS NULL THEN 'no_state' ELSE 'summarized' END
    FROM ordered_records
)
SELECT ingestion_timestamp, count(*) AS raw_rows,
       count(*) FILTER (fate = 'no_name') AS no_name, count(*) FILTER (fate = 'not_us') AS not_us,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'no_state') AS no_state,
       count(*) FILTER (fate = 'summarized') AS summarized
FROM fates
GROUP BY ingestion_timestamp
