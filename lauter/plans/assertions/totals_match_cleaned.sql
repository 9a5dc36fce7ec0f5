-- The stored summary counts what the cleaned view holds now.
SELECT state
FROM (
    SELECT state, total_breweries AS surplus FROM summary
    UNION ALL
    SELECT state_province, -1 FROM cleaned
)
WHERE state IS NOT NULL
GROUP BY state
HAVING sum(surplus) != 0
