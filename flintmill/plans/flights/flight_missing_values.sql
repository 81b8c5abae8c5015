WITH parsed AS (
    SELECT DISTINCT flight_id, coalesce(nullif(carrier, ''), 'UNKNOWN') AS carrier,
           if(regexp_full_match(dep_delay, '-?[0-9]{1,9}'), try_cast(dep_delay AS INT), NULL) AS dep,
           if(regexp_full_match(arr_delay, '-?[0-9]{1,9}'), try_cast(arr_delay AS INT), NULL) AS arr,
           taxi_out, distance
    FROM flights
)
SELECT flight_id, carrier,
       coalesce(dep, avg(dep) OVER (PARTITION BY carrier), avg(dep) OVER ()) AS dep_delay,
       coalesce(arr, avg(arr) OVER (PARTITION BY carrier), avg(arr) OVER ()) AS arr_delay,
       coalesce(taxi_out, avg(taxi_out) OVER ()) AS taxi_out, coalesce(distance, 0) AS distance,
       (4 - list_count([dep, arr, taxi_out, distance]))::INT AS n_missing
FROM parsed
WHERE n_missing <= 2
