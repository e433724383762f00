WITH rejects AS (
    SELECT DISTINCT event_id, make_date(year, month, day) AS landing_date
    FROM test_events
    WHERE event_id IS NOT NULL AND NOT {{is_valid}}
), repairs AS (
    SELECT * FROM resent_tests WHERE {{is_valid}} AND withdrawn IS NOT TRUE
)
SELECT j.event_id, j.landing_date, count(DISTINCT p.resend_id) AS repairs,
       min(p.sent_at) AS first_repaired_at
FROM rejects j
LEFT JOIN repairs p ON p.event_id = j.event_id
                   AND p.sent_at >= j.landing_date AND p.sent_at < j.landing_date + 7
GROUP BY ALL
