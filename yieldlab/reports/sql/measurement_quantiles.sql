SELECT test_type, fab, passed, count(*) AS tests, min(measurement) AS lowest,
       quantile_cont(measurement, 0.25) AS p25, quantile_cont(measurement, 0.5) AS p50,
       quantile_cont(measurement, 0.75) AS p75, max(measurement) AS highest
FROM {{finite_tests}}
GROUP BY ALL
