-- The non-null values that repeat in a candidate key.
-- uses: layer_values
SELECT layer, column_name, value AS repeated_value, row_count
FROM layer_values
WHERE value IS NOT NULL AND row_count > 1
  AND layer || '.' || column_name IN (
      'raw.id', 'cleaned.brewery_id', 'cleaned.brewery_name', 'cleaned.phone', 'cleaned.website_url'
  )
