WITH causes AS (
    SELECT fab, chip_type, test_type, count(*) AS failures
    FROM {{valid_tests}}
    WHERE NOT passed
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INT AS place,
       100 * failures / sum(failures) OVER whole AS share_pct,
       100 * sum(failures) OVER ranking / sum(failures) OVER whole AS cumulative_pct,
       5 * (sum(failures) OVER ranking - failures) < 4 * sum(failures) OVER whole AS is_vital
FROM causes
WINDOW whole AS (PARTITION BY fab),
       ranking AS (PARTITION BY fab
                   ORDER BY failures DESC, chip_type NULLS LAST, test_type NULLS LAST)
