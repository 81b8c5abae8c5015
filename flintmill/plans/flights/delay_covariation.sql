WITH pairs AS (
    SELECT DISTINCT flight_id, carrier,
           try_cast(dep_delay AS INT) AS dep, try_cast(arr_delay AS INT) AS arr
    FROM flights
    WHERE regexp_full_match(dep_delay, '-?[0-9]{1,9}') AND regexp_full_match(arr_delay, '-?[0-9]{1,9}')
)
SELECT carrier, count(*) AS n_flights, covar_pop(dep, arr) AS covar_pop,
       covar_samp(dep, arr) AS covar_samp,
       if(min(dep) < max(dep) AND min(arr) < max(arr), corr(dep, arr), NULL) AS correlation
FROM pairs
GROUP BY carrier
