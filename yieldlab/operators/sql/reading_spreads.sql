SELECT chip_type, test_type, {{stddev_measurement}} AS stddev_measurement
FROM {{valid_tests}}
GROUP BY chip_type, test_type
