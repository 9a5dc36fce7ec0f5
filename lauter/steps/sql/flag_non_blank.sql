-- Whether each raw row has a website.
SELECT id, ingestion_timestamp, website_url, coalesce(strip(website_url), '') <> '' AS has_website
FROM raw_breweries
