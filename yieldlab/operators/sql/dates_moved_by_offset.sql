SELECT event_id, "timestamp", event_ts, event_date
FROM {{valid_tests}}
WHERE NOT contains("timestamp", event_date::VARCHAR)
