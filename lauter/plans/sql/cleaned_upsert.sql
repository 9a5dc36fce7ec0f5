-- The cleaned layer after the arrivals, and what became of each row.
-- uses: cleaned_with_arrivals, cleaned_records
SELECT merged.*,
       CASE WHEN stored.brewery_name IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM cleaned_with_arrivals merged
LEFT JOIN cleaned_records stored ON merged.brewery_id IS NOT DISTINCT FROM stored.brewery_id
