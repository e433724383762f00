SELECT * FROM test_events
EXCEPT
SELECT * FROM test_events WHERE {{is_valid}}
