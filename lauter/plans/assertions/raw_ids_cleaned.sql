-- No id is lost on the way to the cleaned layer.
SELECT id FROM raw WHERE id IS NOT NULL
EXCEPT
SELECT brewery_id FROM cleaned
