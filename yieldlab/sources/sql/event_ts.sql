CASE WHEN regexp_full_match(
    "timestamp",
    '\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*'
) THEN
    CASE WHEN regexp_matches("timestamp", ':.*[Z+-]')
        THEN timezone('UTC', try_cast(
            regexp_replace("timestamp", '([T ]\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ
        ))
        ELSE try_cast(trim("timestamp") AS TIMESTAMP)
    END
END
