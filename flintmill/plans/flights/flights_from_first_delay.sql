WITH timed AS (
    SELECT DISTINCT flight_id, fl_date, origin, crs_dep_time, try_cast(dep_delay AS INT) AS delay
    FROM flights
    WHERE cancelled = 0 AND crs_dep_time IS NOT NULL AND regexp_full_match(dep_delay, '-?[0-9]{1,9}')
)
SELECT flight_id, fl_date, origin, row_number() OVER schedule AS departure_no, delay
FROM timed
WINDOW schedule AS (PARTITION BY fl_date, origin ORDER BY crs_dep_time, flight_id)
QUALIFY max(delay) OVER schedule >= 5
