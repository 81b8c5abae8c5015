WITH pairs AS (
    SELECT DISTINCT flight_id, carrier,
           try_cast(dep_delay AS DOUBLE) AS forecast, try_cast(arr_delay AS DOUBLE) AS truth
    FROM flights
    WHERE regexp_full_match(dep_delay, '-?[0-9]{1,9}') AND regexp_full_match(arr_delay, '-?[0-9]{1,9}')
)
SELECT carrier, count(*) AS n_flights, avg(pow(forecast - truth, 2)) AS mse, sqrt(mse) AS rmse,
       avg(abs(forecast - truth)) AS mae, 1 - mse / nullif(var_pop(truth), 0) AS r2,
       avg(pow(forecast - mean_truth, 2)) AS explained_variance
FROM (SELECT *, avg(truth) OVER (PARTITION BY carrier) AS mean_truth FROM pairs)
GROUP BY carrier
