SELECT operator_id, test_type, {{yield_pct}} AS yield_pct, {{avg_measurement}} AS avg_measurement
FROM {{valid_tests}}
GROUP BY operator_id, test_type
