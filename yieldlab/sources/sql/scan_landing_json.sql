SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
       year, month, day,
       CASE WHEN doc IS NULL
                 OR (measurement IS NULL AND json_type(doc, 'measurement') <> 'NULL')
                 OR (passed IS NULL AND json_type(doc, 'passed') <> 'NULL')
            THEN line_text END AS unread_text
FROM {{landed_lines}}
