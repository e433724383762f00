SELECT fab, chip_type, test_type, event_date, count(*) AS tests FROM {{valid_tests}} GROUP BY ALL
