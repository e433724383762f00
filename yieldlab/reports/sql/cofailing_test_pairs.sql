WITH taken AS (
    SELECT fab, chip_id, test_type, NOT bool_and(passed) AS failed
    FROM {{valid_tests}}
    WHERE passed IS NOT NULL AND test_type IS NOT NULL
    GROUP BY ALL
)
SELECT a.fab, a.test_type AS test_a, b.test_type AS test_b, count(*) AS chips,
       count(*) FILTER (a.failed) AS failed_a, count(*) FILTER (b.failed) AS failed_b,
       count(*) FILTER (a.failed AND b.failed) AS failed_both,
       failed_both * chips / nullif(failed_a * failed_b, 0) AS lift
FROM taken a
JOIN taken b ON a.fab = b.fab AND a.chip_id = b.chip_id AND a.test_type < b.test_type
GROUP BY a.fab, a.test_type, b.test_type
