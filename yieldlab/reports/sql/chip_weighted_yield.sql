SELECT fab, count(DISTINCT chip_id) AS chips, count(*) AS tests,
       (20000 * max(chip_tests) + count(*)) // (2 * count(*)) / 100 AS top_chip_pct,
       {{yield_pct}} AS yield_pct,
       sum(if(passed, 100 / chip_tests, 0)) / count(DISTINCT chip_id) AS chip_weighted_pct
FROM (SELECT *, count(*) OVER (PARTITION BY fab, chip_id) AS chip_tests FROM {{valid_tests}})
GROUP BY fab
