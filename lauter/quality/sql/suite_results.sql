-- The result of each entry of each valid stored suite.
-- uses: layer_values
WITH listed AS (
    SELECT suite_file, json_extract(try_cast(content AS JSON), '$.expectations[*]') AS entries
    FROM expectation_suites
), entries AS (
    SELECT suite_file, entry_no::INT AS entry_no, entry ->> 'expectation_type' AS expectation_type,
           expectation_type = 'expect_table_row_count_to_be_between' AS counts_rows,
           expectation_type = 'expect_column_values_to_not_be_null' AS counts_nulls,
           if(counts_rows, NULL, entry ->> '$.kwargs.column') AS column_name,
           entry -> '$.kwargs.value_set' AS value_set,
           entry ->> '$.kwargs.min_value' AS lowest, entry ->> '$.kwargs.max_value' AS highest,
           list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'], [
               json_type(entry, '$.kwargs.min_value'), json_type(entry, '$.kwargs.max_value')
           ]) AS has_numbers,
           list_has_all(['VARCHAR'], json_type(entry, '$.kwargs.value_set[*]')) AS has_strings
    FROM (
        SELECT suite_file, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM listed
    )
), usable AS (
    SELECT entries.*
    FROM entries LEFT JOIN (DESCRIBE raw_breweries) USING (column_name)
    QUALIFY bool_and(coalesce(
        counts_rows AND has_numbers OR counts_nulls AND column_type IS NOT NULL
        OR expectation_type = 'expect_column_values_to_be_in_set' AND column_type = 'VARCHAR'
           AND json_type(value_set) = 'ARRAY' AND has_strings, false
    )) OVER (PARTITION BY suite_file)
), measured AS (
    SELECT usable.*,
           coalesce(sum(row_count) FILTER (if(
               counts_nulls, value IS NULL, NOT list_contains(value_set::VARCHAR[], value)
           )), 0)::BIGINT AS unexpected,
           sum(row_count) FILTER (counts_nulls OR value IS NOT NULL) AS base
    FROM usable LEFT JOIN (FROM layer_values WHERE layer = 'raw') USING (column_name)
    GROUP BY ALL
), sized AS (
    SELECT *, (SELECT count(*) FROM raw_breweries) AS element_count FROM measured
)
SELECT suite_file, entry_no, expectation_type, column_name,
       if(counts_rows,
          element_count BETWEEN coalesce(lowest, '-inf')::DOUBLE AND coalesce(highest, 'inf')::DOUBLE,
          unexpected = 0) AS success,
       element_count, if(counts_rows, NULL, unexpected) AS unexpected_count,
       100 * unexpected / base AS unexpected_percent
FROM sized
