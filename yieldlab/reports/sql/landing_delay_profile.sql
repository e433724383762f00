WITH delays AS (
    SELECT fab, (landing_date - event_date)::INT AS lag_days, count(*) AS tests,
           {{yield_pct}} AS yield_pct
    FROM {{valid_tests}}
    WHERE event_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       (20000 * sum(tests) OVER (whole ORDER BY lag_days) + sum(tests) OVER whole)
           // (2 * sum(tests) OVER whole) / 100 AS arrived_pct
FROM delays
WINDOW whole AS (PARTITION BY fab)
