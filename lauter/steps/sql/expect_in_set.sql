-- The expectation on the categories.
-- uses: validate_raw_table
SELECT expectation_type, column_name, success, element_count, unexpected_count, unexpected_percent
FROM validate_raw_table
WHERE expectation_type = 'expect_column_values_to_be_in_set'
