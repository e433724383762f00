WITH lines AS (
    SELECT if(is_valid, 'curated', 'dead_letter') AS destination,
           event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp",
           operator_id, landing_date, if(is_valid, family, NULL) AS family,
           if(is_valid, event_date, NULL) AS event_date
    FROM {{landed_tests}}
)
SELECT * FROM lines WHERE destination = 'curated'
UNION ALL
SELECT DISTINCT * FROM lines WHERE destination = 'dead_letter'
