-- The state summary over the raw table and the arrivals.
-- uses: raw_with_arrivals AS raw_breweries, state_stats
SELECT * FROM state_stats
