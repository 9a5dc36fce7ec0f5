-- Precision and recall of the rules for duplicates on the pairs that have a majority verdict.
-- uses: cleaned_records, tallied_pairs, near_duplicate_listings
WITH listings AS (
    SELECT brewery_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits,
           nullif(lower(strip(brewery_name)), '') AS name,
           nullif(lower(strip(address_1)), '') AS street,
           nullif(lower(strip(city)), '') AS town,
           nullif(lower(strip(state_province)), '') AS state,
           regexp_extract(lower(strip(website_url)), '^(https?://)?(www\.)?([^/?#:]*)', 3) AS host
    FROM cleaned_records
), compared AS (
    SELECT judged_same > judged_different AS same,
           a.digits = b.digits AND length(a.digits) = 10 AND a.digits <> repeat(a.digits[1], 10)
               AS same_phone,
           a.street = b.street AND a.town = b.town AND a.state = b.state AS same_address,
           same_phone OR same_address AS same_phone_or_address,
           a.host = b.host AND regexp_full_match(a.host, '[a-z0-9-]+(\.[a-z0-9-]+)+')
               AS same_website_host,
           edit_distance IS NOT NULL OR (id_a = id_b AND a.name || a.town || a.state IS NOT NULL)
               AS similar_name_in_city
    FROM tallied_pairs
    LEFT JOIN near_duplicate_listings USING (id_a, id_b)
    JOIN listings a ON a.brewery_id = id_a
    JOIN listings b ON b.brewery_id = id_b
    WHERE judged_same <> judged_different
)
SELECT rule,
       count(*) AS judged_pairs,
       count(*) FILTER (flagged) AS flagged_pairs,
       avg(same::INT) FILTER (flagged) AS "precision",
       avg(coalesce(flagged, false)::INT) FILTER (same) AS recall
FROM compared UNPIVOT INCLUDE NULLS (flagged FOR rule IN (COLUMNS(* EXCLUDE (same))))
GROUP BY rule
