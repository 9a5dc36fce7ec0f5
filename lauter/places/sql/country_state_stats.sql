-- The summary per country and state.
-- uses: placed_by_country AS placed, summary_measures
SELECT * FROM summary_measures
