-- Each layer's categories outside the accepted set.
-- uses: accepted_types, layer_rows
SELECT *, lower(strip(brewery_type)) IN (FROM accepted_types) AS repairable
FROM (SELECT layer, brewery_type, count(*) AS row_count FROM layer_rows GROUP BY ALL)
WHERE brewery_type NOT IN (FROM accepted_types)
