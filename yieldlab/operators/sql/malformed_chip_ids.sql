SELECT chip_id, count(*) AS raw_rows FROM test_events WHERE NOT {{is_chip_id}} GROUP BY chip_id
