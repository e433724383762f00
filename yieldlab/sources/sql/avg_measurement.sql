CASE WHEN bool_and(measurement < 1e22)
    THEN (2 * sum((try_cast(measurement::VARCHAR AS DECIMAL(28, 6)) * 1000000)::HUGEINT)
          + 1000 * count(*)) // (2000 * count(*)) / 1000
    ELSE round(avg(measurement), 3)
END
