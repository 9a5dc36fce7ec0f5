-- How the deprecated fields compare with their successors.
-- uses: cleaned_records
WITH pairs (field_name, former, successor) AS (
    SELECT 'deprecated_state', deprecated_state, state_province FROM cleaned_records
    UNION ALL SELECT 'deprecated_street', deprecated_street, address_1 FROM cleaned_records
), bare AS (
    SELECT *, coalesce(strip(former), '') AS a, coalesce(strip(successor), '') AS b FROM pairs
)
SELECT field_name,
       CASE WHEN a = '' AND b = '' THEN 'both_missing' WHEN a = '' THEN 'only_current'
            WHEN b = '' THEN 'only_deprecated' WHEN former = successor THEN 'equal'
            WHEN lower(a) = lower(b) THEN 'equal_normalized' ELSE 'different' END AS verdict,
       count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM cleaned_records) AS row_percent
FROM bare
GROUP BY field_name, verdict
