-- The raw categories outside the accepted set.
-- uses: raw_faults
SELECT brewery_type, count(*) AS row_count FROM raw_faults WHERE unaccepted_type GROUP BY brewery_type
