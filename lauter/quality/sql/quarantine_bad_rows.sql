-- The faulty raw rows with their reasons.
-- uses: raw_faults
SELECT * EXCLUDE (null_id, null_name, unaccepted_type),
       concat_ws(',', if(null_id, 'null_id', NULL), if(null_name, 'null_name', NULL),
                 if(unaccepted_type, 'unaccepted_type', NULL),
                 if(longitude IS NOT NULL AND try_cast(longitude AS DOUBLE) IS NULL
                    OR latitude IS NOT NULL AND try_cast(latitude AS DOUBLE) IS NULL,
                    'bad_coordinate', NULL)) AS reasons
FROM raw_faults
WHERE reasons <> ''
