WITH chips AS (
    SELECT fab, week_start, chip_id, chip_type, count(*) AS failure_count,
           count(DISTINCT test_type) AS failed_test_types
    FROM {{valid_tests}}
    WHERE NOT passed AND event_date IS NOT NULL
    GROUP BY ALL
)
SELECT fab, week_start,
       (row_number() OVER (PARTITION BY fab, week_start
                           ORDER BY failure_count DESC, chip_id, chip_type NULLS LAST))::INT AS place,
       chip_id, chip_type, failure_count, failed_test_types
FROM chips
WHERE failure_count >= 3
QUALIFY place <= 20
