-- The raw suite's overall verdict, on which publishing depends.
-- uses: validate_raw_table
SELECT bool_and(success) AS success, count(*) AS evaluated_expectations,
       count(*) FILTER (success) AS successful_expectations,
       count(*) FILTER (NOT success) AS unsuccessful_expectations,
       max(success_percent) AS success_percent, bool_and(success) AS published
FROM validate_raw_table
