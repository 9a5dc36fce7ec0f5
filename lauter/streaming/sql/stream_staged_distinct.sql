-- Each distinct raw row, staged.
-- uses: distinct_raw_rows AS raw_breweries, staged_records
SELECT * FROM staged_records
