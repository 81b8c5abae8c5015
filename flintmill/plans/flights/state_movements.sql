WITH states AS (
    SELECT country, state_name, list_distinct(list(iata)) AS codes FROM airports GROUP BY ALL
)
SELECT country, state_name, count(DISTINCT flight_id) AS n_flights,
       count(DISTINCT flight_id)
           FILTER (list_contains(codes, origin) AND list_contains(codes, dest)) AS n_internal
FROM states LEFT JOIN flights ON list_contains(codes, origin) OR list_contains(codes, dest)
GROUP BY country, state_name
