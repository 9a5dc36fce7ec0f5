-- Distinct API responses with their fault or, for a good page, their elements.
SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY' THEN 'not_array'
       END AS fault,
       CASE WHEN fault IS NULL THEN json_extract(body, '$[*]') END AS elements
FROM (SELECT DISTINCT * FROM api_pages)
