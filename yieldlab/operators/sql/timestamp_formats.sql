SELECT regexp_replace("timestamp", '[0-9]', '9', 'g') AS shape, count(*) AS raw_rows,
       count(event_ts) AS readable_rows, min(event_ts) AS earliest, max(event_ts) AS latest
FROM (SELECT "timestamp", {{event_ts}} AS event_ts FROM test_events)
GROUP BY shape
