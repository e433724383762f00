WITH verdicts AS (
    SELECT chip_id, test_type, count(*) AS tests, max(event_ts) AS last_tested_at,
           first(passed ORDER BY event_ts DESC, passed) AS last_ok
    FROM {{valid_tests}}
    WHERE event_ts IS NOT NULL AND passed IS NOT NULL AND test_type IS NOT NULL
    GROUP BY ALL
), chips AS (
    SELECT chip_id, sum(tests)::BIGINT AS tests, max(last_tested_at) AS last_tested_at,
           coalesce(list(test_type ORDER BY test_type) FILTER (NOT last_ok), []) AS failing_tests,
           list(test_type) AS taken
    FROM verdicts
    GROUP BY chip_id
)
SELECT * EXCLUDE (taken),
       list_filter(['core_vmin', 'idle_leakage', 'junction_temp', 'link_margin', 'peak_clock'],
                   lambda needed: NOT list_contains(taken, needed)) AS missing_tests,
       CASE WHEN len(failing_tests) > 0 THEN 'failing'
            WHEN len(missing_tests) > 0 THEN 'incomplete' ELSE 'good' END AS status
FROM chips
