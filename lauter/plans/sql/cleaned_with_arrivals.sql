-- The cleaned layer over the raw table and the arrivals.
-- uses: raw_with_arrivals AS raw_breweries, cleaned_records
SELECT * FROM cleaned_records
