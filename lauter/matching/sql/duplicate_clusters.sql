-- Listings joined by chains of shared phone numbers or addresses.
-- uses: cleaned_records
WITH RECURSIVE keyed AS (
    SELECT brewery_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits,
           [lower(strip(address_1)), lower(strip(city)), lower(strip(state_province))] AS address
    FROM cleaned_records WHERE brewery_id IS NOT NULL
), holders AS (
    SELECT brewery_id, [digits] AS shared FROM keyed
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
    UNION ALL
    SELECT brewery_id, address FROM keyed WHERE address[1] <> '' AND address[2] <> '' AND address[3] <> ''
), links AS (
    SELECT a.brewery_id AS member, b.brewery_id AS other FROM holders a JOIN holders b USING (shared)
), reached (brewery_id, member) AS (
    SELECT brewery_id, brewery_id FROM keyed
    UNION
    SELECT brewery_id, other FROM reached JOIN links USING (member)
)
SELECT brewery_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY brewery_id
