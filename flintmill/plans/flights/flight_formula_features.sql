SELECT DISTINCT flight_id, try_cast(arr_delay AS DOUBLE) AS label,
       [try_cast(dep_delay AS DOUBLE), distance, taxi_out::DOUBLE * distance] AS features
FROM flights
WHERE cancelled = 0 AND carrier IS NOT NULL AND taxi_out IS NOT NULL AND distance IS NOT NULL
  AND regexp_full_match(dep_delay, '-?[0-9]{1,9}') AND regexp_full_match(arr_delay, '-?[0-9]{1,9}')
