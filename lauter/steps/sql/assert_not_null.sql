-- The raw rows without an id or a name.
SELECT 'id' AS column_name, * FROM raw_breweries WHERE id IS NULL
UNION ALL SELECT 'name', * FROM raw_breweries WHERE name IS NULL
