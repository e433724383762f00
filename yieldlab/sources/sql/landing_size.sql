SELECT count(DISTINCT file_path) AS files, sum(strlen(line_text) + 1)::BIGINT AS bytes
FROM landing_lines
