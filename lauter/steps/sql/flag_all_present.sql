-- Whether each raw row has two readable coordinates.
-- uses: safe_cast_double
SELECT id, ingestion_timestamp, longitude + latitude IS NOT NULL AS has_coordinates FROM safe_cast_double
