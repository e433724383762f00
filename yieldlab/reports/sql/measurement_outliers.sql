WITH centered AS (
    SELECT *, median(measurement) OVER (PARTITION BY chip_type, test_type) AS center
    FROM {{finite_tests}}
    WHERE chip_type IS NOT NULL AND test_type IS NOT NULL
), scaled AS (
    SELECT *, 1.4826 * median(abs(measurement - center)) OVER (PARTITION BY chip_type, test_type)
                  AS spread
    FROM centered
)
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, center, spread,
       (measurement - center) / nullif(spread, 0) AS score
FROM scaled
WHERE passed AND abs(score) > 6
