SELECT chip_id, count(*) AS tests
FROM {{valid_tests}}
GROUP BY chip_id
ORDER BY tests DESC, chip_id
LIMIT 20
