SELECT fab, chip_type, count(*) AS total_tests, count(*) FILTER (passed) AS passes,
       count(*) FILTER (NOT passed) AS failures, {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY fab, chip_type
ORDER BY yield_pct, fab, chip_type NULLS LAST
