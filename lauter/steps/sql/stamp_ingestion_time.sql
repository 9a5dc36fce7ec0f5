-- The arrivals with one ingestion time.
SELECT * REPLACE (TIMESTAMPTZ '2026-05-08 06:00:00+00' AS ingestion_timestamp) FROM raw_arrivals
