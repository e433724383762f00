WITH edits AS (
    SELECT chip_type, family, launch_year FROM family_changes
    WHERE chip_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chip_type ORDER BY changed_at DESC, change_id DESC) = 1
), edited AS (
    SELECT * FROM edits
    UNION ALL BY NAME
    SELECT * FROM chip_families WHERE chip_type NOT IN (SELECT chip_type FROM edits)
), types AS (
    SELECT chip_type, sum(is_test)::BIGINT AS tests
    FROM (SELECT chip_type, 1 AS is_test FROM {{valid_tests}}
          UNION ALL SELECT chip_type, 0 FROM edited)
    GROUP BY chip_type
)
SELECT t.chip_type, o.family AS old_family, o.launch_year AS old_launch_year, n.family,
       n.launch_year, t.tests,
       o.family IS DISTINCT FROM n.family OR o.launch_year IS DISTINCT FROM n.launch_year AS changed
FROM types t
LEFT JOIN chip_families o ON o.chip_type = t.chip_type
LEFT JOIN edited n ON n.chip_type = t.chip_type
