SELECT chip_id, chip_type, fab, count(*) AS failure_count, min(event_ts) AS first_failed_at,
       list(event_ts ORDER BY event_ts)[3] AS alert_at, max(event_ts) AS last_failed_at
FROM {{valid_tests}}
WHERE passed = false AND event_ts IS NOT NULL
GROUP BY ALL
HAVING failure_count >= 3
