WITH paused AS (
    SELECT fab, chip_id, event_ts, passed,
           event_ts - lag(event_ts) OVER (PARTITION BY fab, chip_id ORDER BY event_ts) AS pause
    FROM {{valid_tests}}
    WHERE event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY fab, chip_id ORDER BY event_ts) AS session_no
    FROM paused
)
SELECT fab, chip_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS tests,
       count(*) FILTER (NOT passed) AS failures
FROM numbered
GROUP BY fab, chip_id, session_no
