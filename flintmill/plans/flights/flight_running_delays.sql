WITH timed AS (
    SELECT DISTINCT flight_id, fl_date, origin, crs_dep_time, try_cast(dep_delay AS INT) AS delay
    FROM flights
    WHERE cancelled = 0 AND crs_dep_time IS NOT NULL AND regexp_full_match(dep_delay, '-?[0-9]{1,9}')
)
SELECT flight_id, delay,
       lag(delay) OVER schedule AS previous_delay, lead(delay) OVER schedule AS next_delay,
       first_value(delay) OVER schedule AS first_delay,
       last_value(delay) OVER (schedule ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
           AS last_delay,
       (sum(delay) OVER schedule)::BIGINT AS running_delay,
       (sum(delay) OVER (schedule ROWS 3 PRECEDING))::BIGINT AS last_four_delay,
       (sum(delay) OVER (PARTITION BY fl_date, origin ORDER BY crs_dep_time::BIGINT
                         RANGE 100 PRECEDING))::BIGINT AS last_hour_delay
FROM timed
WINDOW schedule AS (PARTITION BY fl_date, origin ORDER BY crs_dep_time, flight_id)
