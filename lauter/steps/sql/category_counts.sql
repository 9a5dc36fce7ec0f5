-- Raw rows per state and accepted category.
PIVOT raw_breweries
ON brewery_type IN ('micro', 'nano', 'regional', 'brewpub', 'large', 'planning', 'bar', 'contract',
                    'proprietor', 'closed', 'taproom', 'cidery', 'beergarden', 'location')
USING count(*)
GROUP BY state_province
