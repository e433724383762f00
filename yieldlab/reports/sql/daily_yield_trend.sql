SELECT event_date, fab, count(*) AS tests, {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY event_date, fab
ORDER BY event_date NULLS LAST, fab
