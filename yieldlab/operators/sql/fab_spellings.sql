SELECT t.fab, count(*) AS raw_rows, count(a.fab) > 0 AS approved
FROM test_events t LEFT JOIN approved_fabs a ON a.fab = t.fab
GROUP BY t.fab
