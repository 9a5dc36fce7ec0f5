-- Cleaned rows, to be summarized by state.
-- uses: cleaned_records
SELECT {state: state_province} AS place, * FROM cleaned_records
