SELECT fab, chip_type, family IS NOT NULL AS in_lookup, count(*) AS total_tests,
       count(*) - count(passed) AS no_verdict, count(*) - count(test_type) AS no_test_type,
       count(*) - count(event_date) AS undated, {{yield_pct}} AS yield_pct,
       (20000 * count(*) FILTER (passed) + count(passed)) // nullif(2 * count(passed), 0) / 100
           AS decided_yield_pct
FROM {{valid_tests}}
GROUP BY fab, chip_type, family
