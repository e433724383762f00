SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       year, month, day, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM {{valid_tests}}
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY landing_date DESC, measurement, passed NULLS LAST, "timestamp" NULLS LAST, chip_id,
             chip_type NULLS LAST, fab, test_type NULLS LAST, operator_id NULLS LAST
) = 1
