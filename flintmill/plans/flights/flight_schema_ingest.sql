SELECT unnest(['csv', 'json', 'parquet', 'orc']) AS file_format, *
FROM (
    SELECT fl_date, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
           sum(distance)::BIGINT AS total_distance,
           15 * count(*) - count(flight_id) - count(fl_date) - count(carrier) - count(flight_num)
               - count(origin) - count(dest) - count(crs_dep_time) - count(dep_delay)
               - count(arr_delay) - count(taxi_out) - count(air_time) - count(distance)
               - count(cancelled) - count(is_dep_delayed) - count(is_arr_delayed) AS null_cells
    FROM flights GROUP BY fl_date
)
