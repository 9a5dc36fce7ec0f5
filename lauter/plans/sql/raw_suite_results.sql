-- The raw suite's results for each load, and for the whole table under a null timestamp.
-- uses: raw_faults
WITH counts AS (
    SELECT ingestion_timestamp, count(*) AS total, count(brewery_type) AS typed,
           count(*) FILTER (null_id) AS ids, count(*) FILTER (null_name) AS names,
           count(*) FILTER (unaccepted_type) AS types
    FROM raw_faults GROUP BY ROLLUP (ingestion_timestamp)
)
SELECT ingestion_timestamp, entry_no, expectation_type, column_name, success,
       total AS element_count, unexpected_count,
       100 * unexpected_count / nullif(base, 0) AS unexpected_percent,
       bool_and(success) OVER run AS suite_success,
       100 * avg(success::INT) OVER run AS success_percent,
       'breweries_suite' AS expectation_suite_name, 'raw.breweries' AS validation_target
FROM counts, LATERAL (
    VALUES (1, 'expect_column_values_to_not_be_null', 'id', ids = 0, ids, total),
           (2, 'expect_column_values_to_not_be_null', 'name', names = 0, names, total),
           (3, 'expect_table_row_count_to_be_between', NULL, total BETWEEN 7000 AND 15000, NULL, NULL),
           (4, 'expect_column_values_to_be_in_set', 'brewery_type', types = 0, types, typed)
) entries (entry_no, expectation_type, column_name, success, unexpected_count, base)
WINDOW run AS (PARTITION BY ingestion_timestamp)
