SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       family, event_date
FROM {{valid_tests}}
WHERE fab = 'Kelmuth_G3' AND event_date BETWEEN '2025-12-22' AND '2025-12-28'
