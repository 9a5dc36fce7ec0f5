-- Raw rows per state.
SELECT state_province, count(*) AS row_count FROM raw_breweries GROUP BY state_province
