SELECT chip_id, chip_type, fab, count(*) AS failure_count
FROM {{valid_tests}}
WHERE passed = false
GROUP BY ALL
HAVING failure_count >= 3
