coalesce(
    event_id IS NOT NULL
    AND {{is_chip_id}}
    AND (measurement >= 0 OR isnan(measurement))
    AND list_contains((SELECT list(fab) FROM approved_fabs), fab),
    false
)
