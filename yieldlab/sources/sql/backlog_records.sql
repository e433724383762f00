SELECT unnest({{json_event}}),
       try_cast(regexp_extract(doc -> 'year', '^-?\d+$') AS INT) AS year,
       try_cast(regexp_extract(doc -> 'month', '^-?\d+$') AS INT) AS month,
       try_cast(regexp_extract(doc -> 'day', '^-?\d+$') AS INT) AS day,
       file_path
FROM (
    SELECT file_path, {{json_object}} AS doc
    FROM dead_letter_backlog
    WHERE regexp_matches(line_text, '[^\s\pZ]')
)
