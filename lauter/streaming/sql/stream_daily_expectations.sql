-- The raw suite's counts and verdict per UTC day.
-- uses: raw_with_arrivals AS raw_breweries, raw_faults
SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS load_date, count(*) AS element_count,
       count(*) FILTER (null_id) AS null_ids, count(*) FILTER (null_name) AS null_names,
       count(*) FILTER (unaccepted_type) AS unexpected_types,
       element_count BETWEEN 7000 AND 15000 AS row_count_ok,
       row_count_ok AND null_ids + null_names + unexpected_types = 0 AS success
FROM raw_faults
GROUP BY load_date
