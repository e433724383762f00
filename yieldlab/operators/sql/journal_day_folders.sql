SELECT strftime(tested_at, '%Y') AS year, strftime(tested_at, '%m') AS month,
       strftime(tested_at, '%d') AS day, count(*) AS records
FROM tester_journal
WHERE tested_at IS NOT NULL
GROUP BY ALL
