SELECT operator_id, count(*) AS tests, {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY operator_id
ORDER BY yield_pct, operator_id NULLS LAST
