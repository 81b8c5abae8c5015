SELECT DISTINCT flight_id, fl_date, carrier, origin, dest, dep_delay, arr_delay, cancelled, distance
FROM flights
