WITH daily AS (
    SELECT fab, test_type, {{event_ts}}::DATE AS event_date, count(*) AS readings,
           count(*) FILTER (measurement IS NULL OR measurement < 0) AS bad_readings
    FROM test_events
    WHERE fab IN (SELECT fab FROM approved_fabs) AND test_type IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, coalesce(sum(b.readings), 0)::BIGINT AS base_readings,
           coalesce(sum(b.bad_readings), 0)::BIGINT AS base_bad
    FROM daily d
    LEFT JOIN daily b ON b.fab = d.fab AND b.test_type = d.test_type
                     AND d.event_date - b.event_date BETWEEN 1 AND 7
    WHERE d.event_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, bad_readings >= 3 AND bad_readings * base_readings > 3 * base_bad * readings AS alarm
FROM compared
