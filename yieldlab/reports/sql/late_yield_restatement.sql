SELECT event_date, fab, count(*) AS tests, count(*) FILTER (lag > 0) AS late_tests,
       max(lag)::INT AS max_lag_days,
       (20000 * count(*) FILTER (lag <= 0 AND passed) + count(*) FILTER (lag <= 0))
           // nullif(2 * count(*) FILTER (lag <= 0), 0) / 100 AS first_yield_pct,
       {{yield_pct}} AS yield_pct
FROM (SELECT *, landing_date - event_date AS lag FROM {{valid_tests}})
WHERE event_date IS NOT NULL
GROUP BY event_date, fab
