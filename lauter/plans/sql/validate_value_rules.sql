-- How many raw values break each range, pattern and length rule, and whether that is tolerated.
WITH judged(entry_no, expectation_type, column_name, mostly, checked_count, kept) AS (
    SELECT 1, 'expect_column_values_to_be_between', 'latitude', 0.95::DOUBLE, count(latitude),
           count(*) FILTER (abs(try_cast(latitude AS DOUBLE)) <= 90)
    FROM raw_breweries
    UNION ALL
    SELECT 2, 'expect_column_values_to_be_between', 'longitude', 0.99, count(longitude),
           count(*) FILTER (abs(try_cast(longitude AS DOUBLE)) <= 180)
    FROM raw_breweries
    UNION ALL
    SELECT 3, 'expect_column_values_to_match_regex', 'postal_code', 0.95, count(postal_code),
           count(*) FILTER (regexp_full_match(postal_code, '[0-9]{5}(-[0-9]{4})?'))
    FROM raw_breweries
    UNION ALL
    SELECT 4, 'expect_column_values_to_match_regex', 'website_url', 0.99, count(website_url),
           count(*) FILTER (website_url LIKE 'http://%' OR website_url LIKE 'https://%')
    FROM raw_breweries
    UNION ALL
    SELECT 5, 'expect_column_value_lengths_to_be_between', 'name', 1, count(name),
           count(*) FILTER (length(name) BETWEEN 1 AND 200)
    FROM raw_breweries
), results AS (
    SELECT * EXCLUDE (kept), checked_count - kept AS unexpected_count,
           100 * unexpected_count / nullif(checked_count, 0) AS unexpected_percent,
           checked_count = 0 OR kept / checked_count >= mostly AS success
    FROM judged
)
SELECT *, bool_and(success) OVER () AS suite_success FROM results
