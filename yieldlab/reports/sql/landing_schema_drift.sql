WITH objects AS (
    SELECT file_path, line_no, {{folder_date}} AS landing_date, {{json_object}} AS doc
    FROM landing_lines
), fields AS (
    SELECT file_path, line_no, landing_date, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind, unnest(range(len(json_keys(doc)))) AS place
    FROM objects
), last_values AS (
    SELECT landing_date, field_name, arg_max(kind, place) AS kind
    FROM fields
    GROUP BY file_path, line_no, landing_date, field_name
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS json_type,
       count(*) AS line_count,
       min(landing_date) AS first_landing_date,
       max(landing_date) AS last_landing_date,
       field_name IN ('event_id', 'chip_id', 'chip_type', 'fab', 'test_type', 'measurement',
                      'passed', 'timestamp', 'operator_id') AS in_schema
FROM last_values
GROUP BY ALL
