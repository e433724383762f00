WITH files AS (
    SELECT {{folder_date}} AS landing_date, sum(strlen(line_text) + 1)::BIGINT AS size
    FROM landing_lines
    GROUP BY file_path
), calendar AS (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
               AS landing_date
    FROM files
)
SELECT landing_date, count(size) AS files, coalesce(sum(size), 0)::BIGINT AS bytes,
       max(size) AS largest_file_bytes
FROM calendar LEFT JOIN files USING (landing_date)
GROUP BY landing_date
