WITH cells AS (
    SELECT fab, isodow(event_ts) AS day_of_week, hour(event_ts) AS hour_of_day, count(*) AS tests,
           count(*) FILTER (NOT passed) AS failures, {{yield_pct}} AS yield_pct
    FROM {{valid_tests}}
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT fab, (hour_no // 24 + 1)::INT AS day_of_week, (hour_no % 24)::INT AS hour_of_day
    FROM (SELECT fab, unnest(range(168)) AS hour_no FROM (SELECT DISTINCT fab FROM cells))
)
SELECT fab, grid.day_of_week, grid.hour_of_day, coalesce(tests, 0) AS tests,
       coalesce(failures, 0) AS failures, yield_pct
FROM grid LEFT JOIN cells USING (fab, day_of_week, hour_of_day)
