-- State and city spellings that share a normalized form.
-- uses: layer_values
SELECT column_name, value AS spelling, lower(strip(value)) AS normalized, row_count,
       first_value(value) OVER (PARTITION BY column_name, normalized ORDER BY row_count DESC, value)
           AS preferred_spelling
FROM layer_values
WHERE layer = 'cleaned' AND column_name IN ('state_province', 'city') AND normalized <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, normalized) > 1
