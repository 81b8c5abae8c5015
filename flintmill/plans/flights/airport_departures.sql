WITH traffic AS (
    SELECT origin AS code, count(DISTINCT flight_id) AS n FROM flights
    WHERE origin IS NOT NULL GROUP BY origin
), domestic AS (
    SELECT iata AS code, city, state_name FROM airports WHERE country = 'USA' AND iata IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY state_name NULLS LAST, city NULLS LAST) = 1
)
SELECT code, coalesce(city, code) AS place_name, state_name,
       if(n IS NULL, 'dormant', 'active') AS status, coalesce(n, 0) AS departures,
       if(state_name IS NULL, NULL, sum(coalesce(n, 0)) OVER (PARTITION BY state_name))::BIGINT
           AS state_departures
FROM domestic LEFT JOIN traffic USING (code)
UNION ALL
SELECT code, code, NULL, 'unlisted', n, NULL FROM traffic ANTI JOIN airports ON code = iata
