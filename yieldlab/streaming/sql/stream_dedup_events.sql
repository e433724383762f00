SELECT DISTINCT * EXCLUDE (year, month, day) FROM test_events WHERE {{is_valid}}
