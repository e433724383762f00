SELECT family, count(*) AS tests, {{yield_pct}} AS yield_pct, event_date
FROM {{valid_tests}}
GROUP BY family, event_date
