-- Every state's figures in every load.
-- uses: numbered_loads, state_stats_by_load
WITH grid AS (
    SELECT ingestion_timestamp, unnest((SELECT list(DISTINCT state) FROM state_stats_by_load)) AS state
    FROM numbered_loads
), filled AS (
    SELECT ingestion_timestamp, state, coalesce(total_breweries, 0) AS total_breweries,
           pct_with_websites, pct_with_coordinates
    FROM grid LEFT JOIN state_stats_by_load USING (ingestion_timestamp, state)
)
SELECT *, total_breweries - lag(total_breweries) OVER (PARTITION BY state ORDER BY ingestion_timestamp)
              AS total_change
FROM filled
