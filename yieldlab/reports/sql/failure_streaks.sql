WITH numbered AS (
    SELECT *, count(*) FILTER (passed) OVER series AS run_no, lead(event_ts) OVER series AS next_at
    FROM {{attempts}}
    WINDOW series AS (PARTITION BY fab, chip_id, test_type ORDER BY event_ts)
)
SELECT fab, chip_id, test_type, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS attempts, last(next_at ORDER BY event_ts) AS recovered_at
FROM numbered
WHERE NOT passed
GROUP BY fab, chip_id, test_type, run_no
HAVING count(*) >= 3
