SELECT family, launch_year, count(*) AS tests, {{yield_pct}} AS yield_pct
FROM {{valid_tests}}
GROUP BY family, launch_year
