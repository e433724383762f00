WITH shares AS (
    SELECT operator_id, passed,
           avg((NOT passed)::INT) OVER (PARTITION BY fab, chip_type, test_type) AS expected
    FROM {{valid_tests}}
    WHERE passed IS NOT NULL
)
SELECT operator_id, count(*) AS tests, count(*) FILTER (NOT passed) AS failures,
       fsum(expected) AS expected_failures,
       failures / nullif(expected_failures, 0) AS failure_ratio,
       failures > expected_failures + 3 * sqrt(expected_failures) AS flagged
FROM shares
GROUP BY operator_id
