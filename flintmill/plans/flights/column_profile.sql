WITH cells AS (
    SELECT column_name, cell IS NULL AS is_gap,
           if(regexp_full_match(cell, '-?[0-9]{1,9}'), try_cast(cell AS DOUBLE), NULL) AS v
    FROM (SELECT unnest(['dep_delay', 'arr_delay']) AS column_name,
                 unnest([dep_delay, arr_delay]) AS cell FROM flights)
    UNION ALL
    SELECT column_name, cell IS NULL, if(isfinite(cell), cell, NULL)
    FROM (SELECT unnest(['taxi_out', 'air_time', 'distance']) AS column_name,
                 unnest([taxi_out, air_time, distance])::DOUBLE AS cell FROM flights
          UNION ALL SELECT unnest(['x', 'y', 'z']), unnest([x, y, z]) FROM activity_readings)
), centred AS (
    SELECT *, v - avg(v) OVER (PARTITION BY column_name) AS d FROM cells
)
SELECT column_name, count(*) FILTER (is_gap) AS n_null,
       count(*) FILTER (NOT is_gap AND v IS NULL) AS n_bad,
       count(v) AS n_values, count(DISTINCT v) AS n_distinct, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value,
       if(min(v) < max(v), avg(d * d * d) / pow(avg(d * d), 1.5), NULL) AS skewness,
       if(min(v) < max(v), avg(d * d * d * d) / pow(avg(d * d), 2) - 3, NULL) AS kurtosis
FROM (SELECT unnest(['dep_delay', 'arr_delay', 'taxi_out', 'air_time', 'distance', 'x', 'y', 'z'])
             AS column_name)
LEFT JOIN centred USING (column_name)
GROUP BY column_name
