-- The share of each load's rows with a website.
-- uses: flag_non_blank
SELECT ingestion_timestamp,
       round((100 * (count(*) FILTER (has_website) / count(*)))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
           AS pct_with_websites
FROM flag_non_blank
GROUP BY ingestion_timestamp
