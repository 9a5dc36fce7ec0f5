-- Each id's winning row from any country, to be summarized by country and state.
-- uses: ordered_records
SELECT {country_key: country_key, state: state_province} AS place, *
FROM ordered_records
QUALIFY precedence = min(precedence) OVER (PARTITION BY brewery_id)
