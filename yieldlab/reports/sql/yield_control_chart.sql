WITH daily AS (
    SELECT fab, test_type, event_date, count(*) AS tests, count(*) FILTER (NOT passed) AS failures
    FROM {{valid_tests}}
    WHERE event_date IS NOT NULL
    GROUP BY ALL
), totals AS (
    SELECT *, sum(tests) OVER series AS n, sum(failures) OVER series AS f
    FROM daily
    WINDOW series AS (PARTITION BY fab, test_type)
), runs AS (
    SELECT *, failures * n - tests * f AS excess, f / n AS center,
           count(*) FILTER (failures * n <= tests * f)
               OVER (PARTITION BY fab, test_type ORDER BY event_date) AS run_no
    FROM totals
), charted AS (
    SELECT *, (count(*) FILTER (excess > 0)
               OVER (PARTITION BY fab, test_type, run_no ORDER BY event_date))::INT AS run_length
    FROM runs
)
SELECT fab, test_type, event_date, tests, failures, center,
       center + 3 * sqrt(center * (1 - center) / tests) AS upper_limit, run_length,
       (excess > 0 AND excess * excess > 9 * tests * f * (n - f)) OR run_length >= 8 AS alarm
FROM charted
