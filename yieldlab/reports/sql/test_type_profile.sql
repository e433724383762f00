SELECT test_type, fab, count(*) AS total, count(*) FILTER (NOT passed) AS failures,
       {{avg_measurement}} AS avg_measurement, {{stddev_measurement}} AS stddev_measurement
FROM {{valid_tests}}
GROUP BY test_type, fab
ORDER BY failures DESC, test_type NULLS LAST, fab
