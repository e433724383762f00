SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id
FROM {{landed_lines}}
