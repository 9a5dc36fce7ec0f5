-- The stages of a daily run that was restarted after its load.
-- uses: page_scan_outcomes, resumed_raw AS raw_breweries, state_stats
-- uses: assertion_summary, validate_raw_table
WITH landed AS (
    SELECT feed_id, record_count FROM page_scan_outcomes
    WHERE landed AND run_date = DATE '2026-05-07'
), stages AS (
    SELECT 1 AS stage_no, 'extract' AS stage, coalesce(sum(record_count), 0)::BIGINT AS figure,
           false AS failed
    FROM landed
    UNION ALL
    SELECT 2, 'load', count(*), count(*) = 0 AND NOT EXISTS (FROM landed WHERE record_count = 0)
    FROM raw_breweries
    UNION ALL SELECT 3, 'build', count(*), false FROM state_stats
    UNION ALL SELECT 4, 'assert', count(*), count(*) > 0 FROM assertion_summary WHERE NOT passed
    UNION ALL SELECT 5, 'validate', count(*), count(*) > 0 FROM validate_raw_table WHERE NOT success
), ended AS (
    SELECT *, coalesce(min(stage_no) FILTER (failed) OVER (), 5) AS last_stage FROM stages
)
SELECT stage_no, stage,
       if(stage_no > last_stage, 'skipped', if(failed, 'failed', 'succeeded')) AS status,
       if(stage_no > last_stage OR stage = 'load' AND failed, NULL, figure) AS result_count,
       stage_no <= 2 AND NOT failed AS reused
FROM ended
