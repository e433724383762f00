SELECT fab, count(*) AS total, {{yield_pct}} AS yield_pct
FROM {{landed_tests}}
WHERE is_valid
GROUP BY fab
ORDER BY yield_pct, fab
