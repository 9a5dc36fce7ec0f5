-- The raw rows in the United States.
SELECT * FROM raw_breweries WHERE lower(strip(country)) = 'united states'
