SELECT * FROM {{valid_tests}} WHERE isfinite(measurement)
