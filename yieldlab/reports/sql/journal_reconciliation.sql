WITH recorded AS (
    SELECT event_id, min(tested_at) AS first_tested_at
    FROM tester_journal
    WHERE event_id IS NOT NULL
    GROUP BY event_id
), delivered AS (
    SELECT event_id, {{is_valid}} AS ok,
           EXISTS (
               SELECT 1 FROM tester_journal j
               WHERE j.event_id = t.event_id AND j.measurement IS NOT DISTINCT FROM t.measurement
                 AND j.passed IS NOT DISTINCT FROM t.passed
           ) AS intact
    FROM test_events t
)
SELECT event_id, first_tested_at, count(ok) AS deliveries,
       count(*) FILTER (ok) AS valid_deliveries,
       CASE WHEN deliveries = 0 THEN 'lost' WHEN valid_deliveries = 0 THEN 'rejected'
            WHEN bool_or(ok AND intact) THEN 'loaded' ELSE 'altered' END AS status
FROM recorded LEFT JOIN delivered USING (event_id)
GROUP BY event_id, first_tested_at
