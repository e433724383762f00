WITH checked AS (
    SELECT make_date(year, month, day) AS landing_date,
           [event_id IS NULL, NOT {{is_chip_id}}, measurement IS NULL,
            coalesce(measurement < 0, false),
            NOT coalesce(fab IN (SELECT fab FROM approved_fabs), false)] AS faults
    FROM test_events
), by_rule AS (
    SELECT landing_date, unnest(faults) AS broken, list_sum(faults::INT[]) AS fault_count,
           unnest(['event_id_null', 'chip_id_format', 'measurement_null', 'measurement_negative',
                   'fab_not_approved']) AS rule_name
    FROM checked
)
SELECT landing_date, rule_name, count(*) AS raw_rows, count(*) FILTER (broken) AS broken_rows,
       count(*) FILTER (broken AND fault_count = 1) AS sole_rows
FROM by_rule
GROUP BY ALL
