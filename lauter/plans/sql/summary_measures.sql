-- The summary's measures per `place`, a struct of group keys, of the cleaned rows in `placed`.
SELECT unnest(place), * EXCLUDE (place)
FROM (
    SELECT place,
           count(*) AS total_breweries,
           count(*) FILTER (brewery_type = 'micro') AS micro_breweries,
           count(*) FILTER (brewery_type = 'nano') AS nano_breweries,
           count(*) FILTER (brewery_type = 'regional') AS regional_breweries,
           count(*) FILTER (brewery_type = 'brewpub') AS brewpub_breweries,
           count(*) FILTER (brewery_type = 'large') AS large_breweries,
           count(*) FILTER (brewery_type = 'planning') AS planning_breweries,
           count(*) FILTER (brewery_type = 'bar') AS bar_breweries,
           count(*) FILTER (brewery_type = 'contract') AS contract_breweries,
           count(*) FILTER (brewery_type = 'proprietor') AS proprietor_breweries,
           count(*) FILTER (brewery_type = 'closed') AS closed_breweries,
           round((100 * (count(*) FILTER (strip(website_url) <> '') / count(*)))
                 ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_with_websites,
           round((100 * (count(*) FILTER (has_coordinates) / count(*)))
                 ::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS pct_with_coordinates
    FROM placed
    WHERE state_province IS NOT NULL
    GROUP BY place
)
