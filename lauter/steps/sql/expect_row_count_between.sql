-- The expectation on the row count.
-- uses: validate_raw_table
SELECT expectation_type, column_name, success, element_count, unexpected_count, unexpected_percent
FROM validate_raw_table
WHERE expectation_type = 'expect_table_row_count_to_be_between'
