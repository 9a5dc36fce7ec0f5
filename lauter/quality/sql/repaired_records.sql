-- Each id's winning row under any name of the United States, with its repaired state.
-- uses: ordered_records
SELECT {state: repaired_state} AS place, * REPLACE (repaired_state AS state_province)
FROM (
    SELECT *, lower(coalesce(
        nullif(strip(state_province), ''), nullif(strip(deprecated_state), '')
    )) AS repaired_state
    FROM ordered_records
    WHERE regexp_replace(country_key, '\PL', '', 'g')
        IN ('unitedstates', 'unitedstatesofamerica', 'us', 'usa')
    QUALIFY precedence = min(precedence) OVER (PARTITION BY brewery_id)
)
