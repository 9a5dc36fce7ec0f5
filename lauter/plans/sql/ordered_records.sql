-- Staged rows in cleaned form, with their `precedence` under the tie rule: the lowest wins.
-- uses: staged_records
SELECT s.* REPLACE (strip(s.brewery_type) AS brewery_type),
       longitude IS NOT NULL AND latitude IS NOT NULL AS has_coordinates,
       lower(strip(country)) AS country_key,
       row_number() OVER (
           ORDER BY ingestion_timestamp DESC, brewery_name, s.brewery_type, address_1, address_2,
                    address_3, city, state_province, postal_code, country, longitude, latitude,
                    phone, website_url, deprecated_state, deprecated_street
       ) AS precedence
FROM staged_records s
