-- Breweries per website host.
-- uses: cleaned_records
WITH cut AS (
    SELECT state_province,
           lower(strip(website_url)).regexp_replace('^https?://', '').regexp_replace('(?s)[/?#:].*', '')
               .regexp_replace('^www\.', '') AS text
    FROM cleaned_records WHERE strip(website_url) <> ''
)
SELECT if(regexp_full_match(text, '[a-z0-9-]+(\.[a-z0-9-]+)+'), text, NULL) AS host,
       count(*) AS brewery_count, count(DISTINCT state_province) AS state_count,
       100 * count(*) / sum(count(*)) OVER () AS website_percent
FROM cut
GROUP BY host
