-- The records of all accepted snapshot files as text columns.
-- uses: file_elements AS objects, text_fields
SELECT * FROM text_fields
