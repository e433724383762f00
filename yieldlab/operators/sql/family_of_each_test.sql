SELECT chip_type, * EXCLUDE (chip_type, event_ts, landing_date, event_date, week_start)
FROM {{valid_tests}}
