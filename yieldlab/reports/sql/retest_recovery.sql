WITH followed AS (
    SELECT *, lead(passed) OVER series AS next_passed,
           epoch_us(lead(event_ts) OVER series) - epoch_us(event_ts) AS wait_us
    FROM {{attempts}}
    WINDOW series AS (PARTITION BY fab, chip_id, test_type ORDER BY event_ts)
)
SELECT fab, test_type, count(*) AS failed_attempts, count(next_passed) AS retested,
       count(*) FILTER (next_passed) AS recovered, avg(wait_us) / 1e6 AS mean_wait_seconds
FROM followed
WHERE NOT passed
GROUP BY fab, test_type
