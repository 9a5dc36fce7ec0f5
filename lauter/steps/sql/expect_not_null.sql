-- The not-null expectations on id and name.
-- uses: validate_raw_table
SELECT expectation_type, column_name, success, element_count, unexpected_count, unexpected_percent
FROM validate_raw_table
WHERE expectation_type = 'expect_column_values_to_not_be_null'
