-- The state summary of each load alone.
-- uses: placed_by_load AS placed, summary_measures
SELECT * FROM summary_measures
