SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       year, month, day, family, launch_year, event_ts, event_date
FROM {{landed_tests}}
WHERE is_valid
