SELECT year(landed)::INT AS year, month(landed)::INT AS month, day(landed)::INT AS day,
       count(*) AS lines
FROM (SELECT {{folder_date}} AS landed FROM landing_lines)
GROUP BY landed
