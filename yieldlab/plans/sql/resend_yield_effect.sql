WITH changes AS (
    SELECT *, {{event_ts}}::DATE AS event_date
    FROM resent_tests
    WHERE {{is_valid}} OR (withdrawn AND event_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, resend_id DESC) = 1
), versions AS (
    SELECT false AS merged, fab, event_date, passed FROM {{valid_tests}}
    UNION ALL
    SELECT true, fab, event_date, passed FROM {{valid_tests}} ANTI JOIN changes USING (event_id)
    UNION ALL
    SELECT true, fab, event_date, passed FROM changes WHERE withdrawn IS NOT TRUE
), figures AS (
    SELECT merged, fab, event_date, count(*) AS tests, {{yield_pct}} AS yield_pct
    FROM versions
    GROUP BY merged, fab, event_date
)
SELECT fab, event_date,
       coalesce(max(tests) FILTER (NOT merged), 0) AS tests_before,
       coalesce(max(tests) FILTER (merged), 0) AS tests_after,
       max(yield_pct) FILTER (NOT merged) AS yield_before_pct,
       max(yield_pct) FILTER (merged) AS yield_after_pct
FROM figures
GROUP BY fab, event_date
