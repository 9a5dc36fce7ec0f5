-- The ids in the accepted files of several feeds on one date.
-- uses: file_records
SELECT run_date, id,
       count(DISTINCT feed_id) AS feed_count,
       count(DISTINCT [
           name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
           country, longitude, latitude, phone, website_url, state, street
       ]) AS variant_count
FROM file_records
WHERE id IS NOT NULL
GROUP BY run_date, id
HAVING feed_count > 1
