SELECT fab, date_trunc('hour', event_ts) - to_hours(hours_back) AS window_start, count(*) AS tests,
       {{yield_pct}} AS yield_pct, tests >= 10 AND 5 * count(*) FILTER (passed) < 4 * tests AS alert
FROM (SELECT fab, event_ts, passed, unnest(range(6)) AS hours_back FROM {{valid_tests}})
WHERE event_ts IS NOT NULL
GROUP BY fab, window_start
