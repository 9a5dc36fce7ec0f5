-- The raw rows with a name and a state.
SELECT * FROM raw_breweries WHERE name IS NOT NULL AND state_province IS NOT NULL
