-- Raw rows with a flag for each column expectation that they break.
-- uses: accepted_types
SELECT r.*, id IS NULL AS null_id, name IS NULL AS null_name,
       brewery_type IS NOT NULL AND category IS NULL AS unaccepted_type
FROM raw_breweries r LEFT JOIN accepted_types ON brewery_type = category
