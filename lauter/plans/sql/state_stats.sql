-- The state summary.
-- uses: placed_by_state AS placed, summary_measures
SELECT * FROM summary_measures
