SELECT file_path, line_text, doc, unnest({{json_event}}), landing_date,
       year(landing_date)::INT AS year,
       month(landing_date)::INT AS month,
       day(landing_date)::INT AS day
FROM (
    SELECT *, {{json_object}} AS doc, {{folder_date}} AS landing_date
    FROM landing_lines
    WHERE regexp_matches(line_text, '[^\s\pZ]')
)
