-- Snapshot files with their elements and their verdict.
SELECT * EXCLUDE (content), strlen(content) AS size_bytes,
       len(elements) AS element_count,
       CASE WHEN elements IS NULL THEN 'not_array' WHEN len(elements) = 0 THEN 'empty'
            WHEN bad_elements > 0 THEN 'bad_element' ELSE 'ok' END AS verdict,
       verdict IN ('ok', 'empty') AS accepted
FROM (
    SELECT *,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'ARRAY'
                THEN json_extract(content, '$[*]') END AS elements,
           len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) AS bad_elements
    FROM snapshot_files
)
