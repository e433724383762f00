SELECT make_date(year, month, day) AS landing_date, count(*) AS dead_letters
FROM {{dead_letter_rejects}}
GROUP BY ALL
