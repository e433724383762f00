-- DuckDB would let a trailing comma pass, and NaN or Infinity without quotes.
CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
          AND NOT regexp_matches(line_text, ',\s*\}\s*$')
          AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
     THEN line_text::JSON END
