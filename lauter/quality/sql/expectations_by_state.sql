-- The column expectations per state.
-- uses: raw_faults
SELECT state_province, count(*) AS element_count, count(*) FILTER (null_id) AS null_ids,
       count(*) FILTER (null_name) AS null_names,
       count(*) FILTER (unaccepted_type) AS unexpected_types,
       100 * unexpected_types / nullif(count(brewery_type), 0) AS unexpected_type_percent,
       count(*) FILTER (null_id OR null_name OR unaccepted_type) AS failing_rows,
       failing_rows = 0 AS success
FROM raw_faults
GROUP BY state_province
