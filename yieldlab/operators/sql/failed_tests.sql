SELECT * FROM test_events WHERE {{is_valid}} AND passed = false
