SELECT fab, lag(event_ts) OVER (PARTITION BY fab ORDER BY event_ts) AS gap_start,
       event_ts AS gap_end, (epoch_us(event_ts) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM {{valid_tests}}
WHERE event_ts IS NOT NULL
QUALIFY gap_seconds > 3600
