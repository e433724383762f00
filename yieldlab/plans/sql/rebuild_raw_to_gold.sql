SELECT fab, chip_type, family, count(*) AS total_tests, {{yield_pct}} AS yield_pct,
       {{avg_measurement}} AS avg_measurement, event_date
FROM {{landed_tests}}
WHERE is_valid
GROUP BY fab, chip_type, family, event_date
