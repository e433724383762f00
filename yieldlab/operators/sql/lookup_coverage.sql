SELECT chip_type, count(*) AS tests, family, launch_year FROM {{valid_tests}} GROUP BY ALL
