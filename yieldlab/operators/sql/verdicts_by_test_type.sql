SELECT test_type, count(*) AS tests, count(*) FILTER (passed) AS passes,
       count(*) FILTER (NOT passed) AS failures
FROM {{valid_tests}}
GROUP BY test_type
