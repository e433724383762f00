SELECT DISTINCT 'fab=' || fab.replace('%', '%25').replace('/', '%2F').replace('=', '%3D')
                || '/event_date='
                || coalesce(event_date::VARCHAR, '__HIVE_DEFAULT_PARTITION__') AS "partition"
FROM {{valid_tests}}
