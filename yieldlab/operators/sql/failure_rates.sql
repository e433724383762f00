SELECT test_type, fab,
       (20000 * count(*) FILTER (NOT passed) + count(*)) // (2 * count(*)) / 100 AS failure_pct
FROM {{valid_tests}}
GROUP BY test_type, fab
