WITH tests AS (
    SELECT chip_id, chip_type, fab FROM {{valid_tests}}
), homes AS (
    SELECT chip_id, fab AS main_fab
    FROM tests
    GROUP BY chip_id, fab
    QUALIFY row_number() OVER (PARTITION BY chip_id ORDER BY count(*) DESC, fab) = 1
)
SELECT chip_id, count(*) AS tests,
       count(*) FILTER (chip_type <> split_part(chip_id, '-', 1)) AS wrong_type_tests,
       count(DISTINCT fab) AS fabs, main_fab, count(*) FILTER (fab <> main_fab) AS other_fab_tests
FROM tests JOIN homes USING (chip_id)
GROUP BY chip_id, main_fab
HAVING wrong_type_tests > 0 OR fabs > 1
