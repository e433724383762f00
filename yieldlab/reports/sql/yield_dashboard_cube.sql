SELECT grouping(fab, family, test_type, week_start)::INT AS rolled_up,
       fab, family, test_type, week_start, count(*) AS total_tests,
       count(*) FILTER (NOT passed) AS failures, count(DISTINCT chip_id) AS chips,
       {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY CUBE (fab, family, test_type, week_start)
HAVING count(*) > 0
