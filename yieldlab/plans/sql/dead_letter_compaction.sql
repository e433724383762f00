SELECT * EXCLUDE (file_path), count(*) AS copies, min(file_path) AS first_file
FROM {{backlog_records}}
GROUP BY ALL
