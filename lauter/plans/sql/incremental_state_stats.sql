-- The state summary after the arrivals, and how each total moved.
-- uses: state_stats_with_arrivals, state_stats
SELECT live.*, live.total_breweries - coalesce(stored.total_breweries, 0) AS total_change
FROM state_stats_with_arrivals live LEFT JOIN state_stats stored USING (state)
