SELECT event_id, tested_at, strftime(tested_at, '%Y-%m-%dT%H:%M:%S') AS "timestamp"
FROM tester_journal
