SELECT DISTINCT flight_id, fl_date,
       coalesce((SELECT min(city) FROM airports WHERE iata = origin), origin) AS place,
       try_cast(arr_delay AS INT) AS arr_delay
FROM flights
WHERE isodow(fl_date) >= 6 AND origin IS NOT NULL AND is_dep_delayed IS DISTINCT FROM 'YES'
  AND regexp_full_match(arr_delay, '[0-9]{1,9}') AND try_cast(arr_delay AS INT) BETWEEN 15 AND 60
