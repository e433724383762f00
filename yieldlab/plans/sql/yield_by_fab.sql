SELECT fab, count(*) AS total, {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY fab
ORDER BY yield_pct, fab
