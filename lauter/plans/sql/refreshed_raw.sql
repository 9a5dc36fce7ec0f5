-- The raw table that the daily job loads for 2026-05-08.
-- uses: loadable_elements AS objects, text_fields
SELECT * FROM text_fields WHERE run_date = DATE '2026-05-08'
