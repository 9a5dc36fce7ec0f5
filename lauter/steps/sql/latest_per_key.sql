-- Each id's newest raw row; of several, the smallest.
SELECT * FROM raw_breweries whole_row
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC, whole_row) = 1
