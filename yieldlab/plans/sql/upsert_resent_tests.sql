WITH changes AS (
    SELECT * FROM resent_tests
    WHERE {{is_valid}} OR (withdrawn AND event_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, resend_id DESC) = 1
)
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       event_date, NULL::BIGINT AS resend_id
FROM {{valid_tests}}
WHERE event_id NOT IN (SELECT event_id FROM changes)
UNION ALL
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       {{event_ts}}::DATE, resend_id
FROM changes
WHERE withdrawn IS NOT TRUE
