WITH judged AS (
    SELECT file_path, line_text,
           CASE WHEN doc IS NULL THEN ['not_json'] ELSE list_filter([
               CASE WHEN event_id IS NULL THEN 'event_id_null' END,
               CASE WHEN NOT {{is_chip_id}} THEN 'chip_id_format' END,
               CASE WHEN coalesce(json_type(doc, 'measurement'), 'NULL') = 'NULL'
                        THEN 'measurement_null'
                    WHEN measurement IS NULL THEN 'measurement_mistyped'
                    WHEN measurement < 0 THEN 'measurement_negative' END,
               CASE WHEN fab IS NULL OR fab NOT IN (FROM approved_fabs) THEN 'fab_not_approved' END
           ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM {{landed_lines}}
)
SELECT file_path, line_text, count(*) AS copies, reasons FROM judged WHERE reasons <> [] GROUP BY ALL
