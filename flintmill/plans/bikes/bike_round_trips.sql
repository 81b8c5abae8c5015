SELECT t1.bike_id, count(*) OVER (PARTITION BY t1.bike_id) AS n_rounds,
       t1.start_station AS station_a, t2.start_station AS station_b, t3.start_station AS station_c,
       t1.trip_id AS first_trip_id, date_sub('second', t1.start_time, t3.start_time) AS span_seconds
FROM bike_trips t1
JOIN bike_trips t2 ON t2.bike_id = t1.bike_id AND t2.start_station = t1.end_station
JOIN bike_trips t3 ON t3.bike_id = t1.bike_id AND t3.start_station = t2.end_station
                  AND t3.end_station = t1.start_station
WHERE t1.start_time < t2.start_time AND t2.start_time < t3.start_time
  AND t1.start_station <> t2.start_station AND t2.start_station <> t3.start_station
QUALIFY row_number() OVER (PARTITION BY t1.bike_id
                           ORDER BY span_seconds, t1.trip_id, t2.trip_id, t3.trip_id) = 1
