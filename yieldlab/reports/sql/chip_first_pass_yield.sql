WITH verdicts AS (
    SELECT fab, chip_type, chip_id, test_type,
           first(passed ORDER BY event_ts, passed) AS first_ok,
           first(passed ORDER BY event_ts DESC, passed) AS last_ok
    FROM {{valid_tests}}
    WHERE event_ts IS NOT NULL AND passed IS NOT NULL AND test_type IS NOT NULL
    GROUP BY ALL
), per_chip AS (
    SELECT fab, chip_type, chip_id, bool_and(first_ok) AS first_ok, bool_and(last_ok) AS last_ok
    FROM verdicts
    GROUP BY ALL
)
SELECT fab, chip_type, count(*) AS chips, count(*) FILTER (first_ok) AS first_pass_chips,
       count(*) FILTER (last_ok) AS final_pass_chips,
       (20000 * first_pass_chips + chips) // (2 * chips) / 100 AS first_pass_pct,
       (20000 * final_pass_chips + chips) // (2 * chips) / 100 AS final_pass_pct
FROM per_chip
GROUP BY fab, chip_type
