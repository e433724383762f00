WITH levels AS (
    SELECT chip_id, test_type, fab, count(*) AS readings, avg(measurement) AS level
    FROM {{finite_tests}}
    GROUP BY ALL
    HAVING count(*) >= 5
), units AS (
    SELECT own.*, avg(other.level) AS elsewhere
    FROM levels own JOIN levels other USING (chip_id, test_type)
    WHERE own.fab <> other.fab
    GROUP BY ALL
)
SELECT fab, test_type, count(*) AS units, sum(readings)::BIGINT AS readings,
       avg(level) - avg(elsewhere) AS reading_offset,
       100 * reading_offset / nullif(avg(elsewhere), 0) AS offset_pct
FROM units
GROUP BY fab, test_type
