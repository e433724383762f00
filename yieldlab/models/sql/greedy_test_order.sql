WITH RECURSIVE chips AS (
    SELECT chip_type, chip_id, list(DISTINCT test_type) AS caught_by
    FROM {{valid_tests}}
    WHERE NOT passed AND chip_type IS NOT NULL AND test_type IS NOT NULL
    GROUP BY ALL
), picks AS (
    SELECT DISTINCT chip_type, []::VARCHAR[] AS picked, 0::BIGINT AS new_chips FROM chips
    UNION ALL
    (
        SELECT chip_type, list_append(picked, test_type), count(*)
        FROM (
            SELECT chip_type, picked, unnest(caught_by) AS test_type
            FROM picks JOIN chips USING (chip_type)
            WHERE NOT list_has_any(caught_by, picked)
        )
        GROUP BY chip_type, picked, test_type
        QUALIFY row_number() OVER (PARTITION BY chip_type ORDER BY count(*) DESC, test_type) = 1
    )
)
SELECT chip_type, len(picked)::INT AS pick_no, picked[-1] AS test_type, new_chips,
       sum(new_chips) OVER (PARTITION BY chip_type ORDER BY len(picked))
           / sum(new_chips) OVER (PARTITION BY chip_type) AS caught_share
FROM picks
WHERE len(picked) > 0
