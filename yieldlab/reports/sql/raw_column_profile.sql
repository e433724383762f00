WITH cells AS (
    SELECT unnest(['event_id', 'chip_id', 'chip_type', 'fab', 'test_type', 'measurement', 'passed',
                   'timestamp', 'operator_id']) AS column_name,
           unnest([event_id, chip_id, chip_type, fab, test_type,
                   CASE WHEN measurement = 0 THEN '0' WHEN isnan(measurement) THEN 'nan'
                        ELSE measurement::VARCHAR END,
                   passed::VARCHAR, "timestamp", operator_id]) AS cell
    FROM test_events
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS equal_rows,
           column_name NOT IN ('measurement', 'passed') AS is_text
    FROM cells
)
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values, max(equal_rows) AS top_value_rows,
       if(is_text, count(*) FILTER (cell = ''), NULL) AS empty_rows,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_rows,
       if(is_text, count(*) FILTER (regexp_matches(cell, '[^\x00-\x7f]')), NULL) AS non_ascii_rows,
       if(is_text, max(length(cell)), NULL)::INT AS max_length
FROM counted
GROUP BY column_name, is_text
