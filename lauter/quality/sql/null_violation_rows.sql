-- The rows that lack an id or a name.
-- uses: layer_rows
SELECT layer, if(layer = 'raw', lacks, 'brewery_' || lacks) AS column_name, brewery_id, brewery_name,
       brewery_type, address_1, city, state_province, ingestion_timestamp
FROM (
    SELECT 'id' AS lacks, * FROM layer_rows WHERE brewery_id IS NULL
    UNION ALL SELECT 'name', * FROM layer_rows WHERE brewery_name IS NULL
)
