WITH means AS (
    SELECT fab, chip_id, test_type,
           if(min(measurement) = max(measurement), min(measurement), avg(measurement)) AS reading
    FROM {{finite_tests}}
    WHERE test_type IS NOT NULL
    GROUP BY ALL
)
SELECT a.fab, a.test_type AS test_a, b.test_type AS test_b, count(*) AS chips,
       CASE WHEN count(DISTINCT a.reading) > 1 AND count(DISTINCT b.reading) > 1
            THEN corr(a.reading, b.reading) END AS correlation
FROM means a
JOIN means b ON a.fab = b.fab AND a.chip_id = b.chip_id AND a.test_type < b.test_type
GROUP BY ALL
HAVING count(*) >= 3
