SELECT *,
       make_date(year, month, day) AS landing_date,
       event_ts::DATE AS event_date,
       date_trunc('week', event_ts)::DATE AS week_start
FROM (SELECT *, {{event_ts}} AS event_ts FROM test_events WHERE {{is_valid}})
LEFT JOIN chip_families USING (chip_type)
