SELECT fab, coalesce(['fail', 'pass'][passed::INT + 1], 'undecided') AS verdict, count(*) AS tests
FROM {{valid_tests}}
GROUP BY ALL
