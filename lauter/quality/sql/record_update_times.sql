-- Each accepted record's update time, as text and as an instant.
-- uses: file_elements
SELECT file_path, run_date, feed_id, record_no, element ->> 'updated_at' AS updated_at,
       CASE WHEN regexp_full_match(
           updated_at,
           '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'
       ) THEN try_cast(
           CASE WHEN length(updated_at) = 10 THEN updated_at || ' 00:00:00Z'
                WHEN regexp_matches(updated_at, '(Z|[+-]\d\d:\d\d)$') THEN updated_at
                ELSE updated_at || 'Z' END AS TIMESTAMPTZ
       ) END AS instant
FROM file_elements
