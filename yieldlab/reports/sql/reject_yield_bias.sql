WITH figures AS (
    SELECT fab, is_valid, count(*) AS raw_rows, {{yield_pct}} AS yield_pct
    FROM (SELECT *, {{is_valid}} AS is_valid FROM test_events WHERE fab IN (FROM approved_fabs))
    GROUP BY fab, ROLLUP (is_valid)
)
SELECT fab,
       coalesce(max(raw_rows) FILTER (is_valid), 0) AS valid_rows,
       coalesce(max(raw_rows) FILTER (NOT is_valid), 0) AS rejected_rows,
       max(yield_pct) FILTER (is_valid) AS valid_yield_pct,
       max(yield_pct) FILTER (NOT is_valid) AS rejected_yield_pct,
       max(yield_pct) FILTER (is_valid IS NULL) AS raw_yield_pct
FROM figures
GROUP BY fab
