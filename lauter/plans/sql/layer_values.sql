-- How many rows hold each value, null included, in each column of each layer.
-- uses: staged_records, cleaned_records, state_stats
WITH cells AS (
    SELECT 'raw' AS layer, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_breweries)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_records)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cleaned', * FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned_records)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'summary', * FROM (SELECT COLUMNS(*)::VARCHAR FROM state_stats)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT layer, column_name, value, count(*) AS row_count FROM cells GROUP BY ALL
