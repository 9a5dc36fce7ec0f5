-- All raw rows with a processing time.
SELECT *, TIMESTAMPTZ '2026-05-08 12:00:00+00' AS loaded_at FROM raw_breweries
