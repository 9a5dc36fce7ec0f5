-- Each state's total before and after the arrivals.
-- uses: state_stats_with_arrivals, state_stats
SELECT state, coalesce(stored.total_breweries, 0) AS stored_total,
       coalesce(live.total_breweries, 0) AS live_total, stored_total <> live_total AS is_stale
FROM state_stats stored FULL JOIN state_stats_with_arrivals live USING (state)
