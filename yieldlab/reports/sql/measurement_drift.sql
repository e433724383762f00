WITH readings AS (
    SELECT fab, test_type, week_start, measurement
    FROM {{finite_tests}}
    WHERE test_type IS NOT NULL AND event_date IS NOT NULL
), sides AS (
    SELECT *, true AS is_current FROM readings
    UNION ALL
    SELECT fab, test_type, week_start + 7, measurement, false FROM readings
), ranked AS (
    SELECT *, count(*) FILTER (is_current) OVER upto AS now_below,
           count(*) FILTER (NOT is_current) OVER upto AS earlier_below,
           count(*) FILTER (is_current) OVER whole AS tests,
           count(*) FILTER (NOT is_current) OVER whole AS previous_tests
    FROM sides
    WINDOW whole AS (PARTITION BY fab, test_type, week_start),
           upto AS (PARTITION BY fab, test_type, week_start ORDER BY measurement)
)
SELECT fab, test_type, week_start, tests, previous_tests,
       avg(measurement) FILTER (is_current) AS mean_value,
       avg(measurement) FILTER (NOT is_current) AS previous_mean,
       max(abs(now_below / tests - earlier_below / previous_tests)) AS ks_distance
FROM ranked
WHERE tests > 0 AND previous_tests > 0
GROUP BY ALL
