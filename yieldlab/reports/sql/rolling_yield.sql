WITH daily AS (
    SELECT fab, chip_type, event_date, count(*) AS tests, count(*) FILTER (passed) AS passes
    FROM {{valid_tests}}
    WHERE event_date IS NOT NULL
    GROUP BY ALL
), pooled AS (
    SELECT d.fab, d.chip_type, d.event_date, d.tests,
           sum(e.tests) FILTER (d.event_date - e.event_date < 7)::BIGINT AS window_tests,
           sum(e.passes) FILTER (d.event_date - e.event_date < 7) AS window_passes,
           sum(e.tests)::BIGINT AS to_date_tests,
           sum(e.passes) AS to_date_passes
    FROM daily d
    JOIN daily e ON e.fab = d.fab AND e.chip_type IS NOT DISTINCT FROM d.chip_type
                AND e.event_date <= d.event_date
    GROUP BY ALL
)
SELECT fab, chip_type, event_date, tests, window_tests,
       (20000 * window_passes + window_tests) // (2 * window_tests) / 100 AS window_yield_pct,
       to_date_tests,
       (20000 * to_date_passes + to_date_tests) // (2 * to_date_tests) / 100 AS to_date_yield_pct
FROM pooled
