SELECT fab, count(*) AS raw_rows, count(event_id) AS with_event_id,
       count(measurement) AS with_measurement
FROM test_events
GROUP BY fab
