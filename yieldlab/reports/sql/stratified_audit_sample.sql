SELECT fab, chip_type, passed,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || event_id)))::INT AS draw_no,
       event_id, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 50) AS weight
FROM (SELECT DISTINCT fab, chip_type, passed, event_id FROM {{valid_tests}})
WINDOW stratum AS (PARTITION BY fab, chip_type, passed)
QUALIFY draw_no <= 50
