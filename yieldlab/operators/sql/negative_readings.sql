SELECT test_type, measurement, count(*) AS raw_rows
FROM test_events
WHERE measurement < 0
GROUP BY ALL
