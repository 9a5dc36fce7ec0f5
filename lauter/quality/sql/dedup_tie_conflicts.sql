-- The ids whose newest United States rows disagree.
-- uses: staged_records
WITH tied AS (
    SELECT * FROM staged_records
    WHERE lower(strip(country)) = 'united states'
    QUALIFY rank() OVER (PARTITION BY brewery_id ORDER BY ingestion_timestamp DESC) = 1
), differing AS (
    SELECT brewery_id, column_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tied)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (brewery_id))))
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
), conflicts AS (
    SELECT brewery_id, ingestion_timestamp, count(*) AS tied_rows, count(DISTINCT t) AS variant_count,
           any_value(json_keys(to_json(t))) AS column_order
    FROM tied t GROUP BY ALL
)
SELECT c.* EXCLUDE (column_order),
       string_agg(column_name, ',' ORDER BY list_position(column_order, column_name)) AS differing_columns
FROM conflicts c JOIN differing d ON c.brewery_id IS NOT DISTINCT FROM d.brewery_id
GROUP BY ALL
