SELECT event_id, count(*) AS deliveries,
       count(DISTINCT (chip_id, chip_type, fab, measurement, operator_id, passed, test_type,
                       "timestamp")) AS versions,
       list_filter([
           if(count(DISTINCT [chip_id]) > 1, 'chip_id', NULL),
           if(count(DISTINCT [chip_type]) > 1, 'chip_type', NULL),
           if(count(DISTINCT [fab]) > 1, 'fab', NULL),
           if(count(DISTINCT [measurement]) > 1, 'measurement', NULL),
           if(count(DISTINCT [operator_id]) > 1, 'operator_id', NULL),
           if(count(DISTINCT [passed]) > 1, 'passed', NULL),
           if(count(DISTINCT [test_type]) > 1, 'test_type', NULL),
           if(count(DISTINCT ["timestamp"]) > 1, 'timestamp', NULL)
       ], lambda field: field IS NOT NULL) AS differing_fields,
       min(make_date(year, month, day)) AS first_landing_date,
       max(make_date(year, month, day)) AS last_landing_date
FROM test_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
