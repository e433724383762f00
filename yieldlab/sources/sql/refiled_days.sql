SELECT strftime(event_date, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS lines
FROM {{valid_tests}}
WHERE event_date IS NOT NULL
GROUP BY event_date
