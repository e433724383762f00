SELECT count(*) AS raw, count(*) FILTER (ok) AS valid, count(*) FILTER (NOT ok) AS rejected,
       count(DISTINCT whole_row) FILTER (NOT ok) AS rejected_distinct
FROM (SELECT {{is_valid}} AS ok, t AS whole_row FROM test_events t)
