SELECT chip_type, test_type, {{avg_measurement}} AS avg_measurement
FROM {{valid_tests}}
GROUP BY chip_type, test_type
