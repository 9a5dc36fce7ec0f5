-- The raw table and the rows that have come since.
SELECT * FROM main.raw_breweries UNION ALL SELECT * FROM raw_arrivals
