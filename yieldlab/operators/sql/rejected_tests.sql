SELECT DISTINCT * FROM test_events WHERE NOT {{is_valid}}
