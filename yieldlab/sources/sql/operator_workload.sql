SELECT operator_id, count(*) AS tests, count(*) FILTER (NOT passed) AS failures
FROM {{valid_tests}}
GROUP BY operator_id
