WITH chips AS (
    SELECT fab, min(event_ts) FILTER (NOT passed) AS failed_at,
           (epoch_us(coalesce(failed_at, max(event_ts))) - epoch_us(min(event_ts))) // 3600000000
               AS elapsed_hours
    FROM {{valid_tests}}
    WHERE event_ts IS NOT NULL
    GROUP BY fab, chip_id
), steps AS (
    SELECT fab, elapsed_hours,
           (sum(count(*)) OVER (PARTITION BY fab ORDER BY elapsed_hours DESC))::BIGINT AS at_risk,
           count(failed_at) AS failed, count(*) - count(failed_at) AS censored
    FROM chips
    GROUP BY fab, elapsed_hours
)
SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY fab ORDER BY elapsed_hours) AS survival
FROM steps
