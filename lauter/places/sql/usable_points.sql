-- The cleaned rows whose coordinates can be put on a map.
-- uses: cleaned_records
SELECT * FROM cleaned_records
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
