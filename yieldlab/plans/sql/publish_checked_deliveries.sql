WITH deliveries AS (
    SELECT make_date(year, month, day) AS landing_date, count(*) AS raw_rows,
           count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM (SELECT *, {{is_valid}} AS is_valid FROM test_events)
    GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN rejected_rows * 20 <= raw_rows THEN 'published'
        WHEN landing_date = min(landing_date) FILTER (rejected_rows * 20 > raw_rows) OVER ()
            THEN 'released'
        ELSE 'held'
    END AS status
    FROM deliveries
)
SELECT landing_date, status, raw_rows, rejected_rows,
       if(status = 'held', 0, raw_rows - rejected_rows) AS curated_rows,
       if(status = 'held', raw_rows - rejected_rows, 0) AS held_rows
FROM judged
