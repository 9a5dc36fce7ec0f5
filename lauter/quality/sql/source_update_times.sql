-- How many update times each accepted file has, and their range.
-- uses: record_update_times
SELECT run_date, feed_id, count(*) AS record_count,
       count(*) FILTER (updated_at IS NULL) AS missing_count, count(instant) AS valid_count,
       count(updated_at) FILTER (instant IS NULL) AS invalid_count,
       min(instant) AS oldest_update, max(instant) AS newest_update
FROM record_update_times
GROUP BY run_date, feed_id
