WITH letters AS (
    SELECT 'abcdefghijklmnopqrstuvwxyz' AS small, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capital
), repaired AS (
    SELECT DISTINCT b.* EXCLUDE (file_path) REPLACE (
        translate(trim(chip_id, ' '), small, capital) AS chip_id,
        (SELECT min(a.fab) FROM approved_fabs a
         WHERE translate(a.fab, small, capital) = translate(trim(b.fab, ' '), small, capital)) AS fab
    )
    FROM {{backlog_records}} b, letters
)
SELECT repaired.*, family, {{event_ts}}::DATE AS event_date
FROM repaired LEFT JOIN chip_families USING (chip_type)
WHERE {{is_valid}}
