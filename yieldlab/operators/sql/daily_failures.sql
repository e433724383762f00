SELECT event_date, fab, count(*) AS failures
FROM {{valid_tests}}
WHERE passed = false
GROUP BY ALL
ORDER BY event_date NULLS LAST, fab
