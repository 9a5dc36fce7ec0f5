-- One best record per cluster.
-- uses: cleaned_records, duplicate_clusters
WITH members AS (
    SELECT *, row_number() OVER (ORDER BY ingestion_timestamp DESC, brewery_id) AS place
    FROM duplicate_clusters JOIN cleaned_records USING (brewery_id)
)
SELECT cluster_id, count(*) AS listing_count, max(ingestion_timestamp) AS last_seen,
       first(brewery_name ORDER BY place) FILTER (strip(brewery_name) <> '') AS brewery_name,
       first(brewery_type ORDER BY place) FILTER (strip(brewery_type) <> '') AS brewery_type,
       first(phone ORDER BY place) FILTER (strip(phone) <> '') AS phone,
       first(website_url ORDER BY place) FILTER (strip(website_url) <> '') AS website_url,
       first(address_1 ORDER BY place) AS address_1, first(city ORDER BY place) AS city,
       first(state_province ORDER BY place) AS state_province,
       first(latitude ORDER BY place) FILTER (has_coordinates) AS latitude,
       first(longitude ORDER BY place) FILTER (has_coordinates) AS longitude
FROM members
GROUP BY cluster_id
