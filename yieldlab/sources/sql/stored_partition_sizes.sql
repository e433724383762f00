SELECT fab, event_date, count(*) AS tests FROM {{valid_tests}} GROUP BY ALL
