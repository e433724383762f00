WITH scaled AS (
    SELECT test_type, fab, passed, (measurement::VARCHAR::DECIMAL(30, 3) * 1000)::HUGEINT AS m
    FROM {{finite_tests}}
    WHERE test_type IS NOT NULL
), ranged AS (
    SELECT *, min(m) OVER test AS lo, max(m) OVER test - min(m) OVER test + 1 AS span
    FROM scaled
    WINDOW test AS (PARTITION BY test_type)
)
SELECT test_type, fab, bin_no, (lo + bin_no * span / 50) / 1000 AS bin_start, count(*) AS tests,
       count(*) FILTER (NOT passed) AS failures
FROM (SELECT *, (50 * (m - lo) // span)::INT AS bin_no FROM ranged)
GROUP BY ALL
