SELECT dest, count(*) AS n_flights, count(*) FILTER (origin = dest) AS n_returning
FROM flights
GROUP BY dest
