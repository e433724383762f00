CASE WHEN count(*) = 1 THEN NULL
     WHEN bool_and(isfinite(measurement))
         THEN round(stddev_samp(measurement) FILTER (isfinite(measurement)), 3)
     ELSE 'NaN'::DOUBLE
END
