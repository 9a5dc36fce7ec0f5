-- The raw table and the arrivals without copies.
SELECT * FROM main.raw_breweries UNION SELECT * FROM raw_arrivals
