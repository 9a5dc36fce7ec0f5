-- Requests and their outcomes per UTC hour.
-- uses: classified_pages
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS request_count,
       count(*) FILTER (attempt > 1) AS retry_count,
       count(*) FILTER (fault = 'no_response') AS no_response,
       count(*) FILTER (fault = 'http_error') AS http_errors,
       count(*) FILTER (fault = 'not_array') AS bad_bodies,
       count(*) FILTER (fault IS NULL) AS good_pages,
       coalesce(sum(len(elements)), 0)::BIGINT AS record_count
FROM classified_pages
GROUP BY hour_start
