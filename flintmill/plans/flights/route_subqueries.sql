WITH routes AS (
    SELECT origin, dest, count(DISTINCT flight_id) AS n_flights FROM flights
    WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL
)
SELECT *,
       EXISTS (FROM routes b WHERE b.origin = r.dest AND b.dest = r.origin) AS has_return,
       dest IN (SELECT dest FROM routes GROUP BY dest ORDER BY sum(n_flights) DESC, dest LIMIT 5)
           AS to_top_destination,
       max(n_flights) OVER () AS busiest_route_flights,
       dest NOT IN (SELECT iata FROM airports) AS dest_unlisted
FROM routes r
