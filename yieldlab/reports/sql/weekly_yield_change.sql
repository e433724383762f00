WITH dated AS (
    SELECT * FROM {{valid_tests}} WHERE event_date IS NOT NULL
), types AS (
    SELECT fab, week_start, chip_type, count(*) AS tests,
           100 * count(*) FILTER (passed) / count(*) AS pct
    FROM dated GROUP BY ALL
), weeks AS (
    SELECT fab, week_start, count(*) AS tests, 100 * count(*) FILTER (passed) / count(*) AS pct
    FROM dated GROUP BY ALL
), mixes AS (
    SELECT t.fab, t.week_start, sum(t.tests * coalesce(p.pct, t.pct)) / sum(t.tests) AS pct
    FROM types t
    LEFT JOIN types p ON p.fab = t.fab AND p.week_start = t.week_start - 7
                     AND p.chip_type IS NOT DISTINCT FROM t.chip_type
    GROUP BY ALL
)
SELECT w.fab, w.week_start, w.tests, w.pct AS current_pct, p.pct AS previous_pct,
       CASE WHEN p.pct IS NOT NULL THEN m.pct END AS mix_only_pct
FROM weeks w
JOIN mixes m ON m.fab = w.fab AND m.week_start = w.week_start
LEFT JOIN weeks p ON p.fab = w.fab AND p.week_start = w.week_start - 7
