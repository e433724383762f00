SELECT fab, chip_id, test_type, event_ts, bool_and(passed) AS passed
FROM {{valid_tests}}
WHERE event_ts IS NOT NULL AND passed IS NOT NULL AND test_type IS NOT NULL
GROUP BY ALL
