-- Each load's cleaned rows, to be summarized by load and state.
-- uses: cleaned_by_load
SELECT {ingestion_timestamp: ingestion_timestamp, state: state_province} AS place, *
FROM cleaned_by_load
