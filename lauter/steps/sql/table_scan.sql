-- The raw table as it is.
SELECT * FROM raw_breweries
