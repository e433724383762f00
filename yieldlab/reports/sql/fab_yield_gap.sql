WITH fabs AS (
    SELECT chip_type, fab, count(*) AS tests, count(*) FILTER (passed) AS passes
    FROM {{valid_tests}}
    GROUP BY ALL
), compared AS (
    SELECT f.chip_type, f.fab, f.tests, sum(o.tests)::BIGINT AS others,
           f.passes / f.tests - sum(o.passes) / sum(o.tests) AS gap,
           (f.passes + sum(o.passes)) / (f.tests + sum(o.tests)) AS pooled
    FROM fabs f
    LEFT JOIN fabs o ON o.chip_type IS NOT DISTINCT FROM f.chip_type AND o.fab <> f.fab
    GROUP BY f.chip_type, f.fab, f.tests, f.passes
)
SELECT chip_type, fab, tests, coalesce(others, 0) AS other_tests, 100 * gap AS gap_points,
       gap / nullif(sqrt(pooled * (1 - pooled) * (1 / tests + 1 / others)), 0) AS z_score
FROM compared
