-- The profile of each raw text column.
-- uses: layer_values
SELECT column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (bare = ''), 0)::BIGINT AS blank_count,
       coalesce(sum(n) FILTER (bare <> '' AND bare <> value), 0)::BIGINT AS padded_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       any_value(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE raw_breweries)
LEFT JOIN (
    SELECT column_name, value, strip(value) AS bare, row_count AS n FROM layer_values WHERE layer = 'raw'
) USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
