SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed,
       strftime(tested_at, '%Y-%m-%dT%H:%M:%S') AS "timestamp", operator_id,
       strftime(tested_at, 'year=%Y/month=%m/day=%d') AS folder
FROM tester_journal
