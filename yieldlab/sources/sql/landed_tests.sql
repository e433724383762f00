SELECT *, event_ts::DATE AS event_date
FROM (SELECT *, {{is_valid}} AS is_valid, {{event_ts}} AS event_ts FROM {{landed_lines}})
LEFT JOIN chip_families USING (chip_type)
