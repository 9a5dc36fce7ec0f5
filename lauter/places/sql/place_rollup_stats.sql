-- The summary per city, per state and for the nation.
-- uses: placed_at_each_level AS placed, summary_measures
SELECT * FROM summary_measures
