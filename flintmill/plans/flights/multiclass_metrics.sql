WITH banded AS (
    SELECT DISTINCT flight_id,
           [CASE WHEN d <= 0 THEN 'on_time' WHEN d <= 15 THEN 'minor'
                 WHEN d <= 60 THEN 'major' ELSE 'severe' END
            FOR d IN try_cast([arr_delay, dep_delay] AS INT[])] AS bands
    FROM flights
    WHERE regexp_full_match(dep_delay, '-?[0-9]{1,9}') AND regexp_full_match(arr_delay, '-?[0-9]{1,9}')
), cells AS (
    SELECT actual, predicted, count(flight_id) AS n_flights
    FROM (SELECT actual, unnest(['on_time', 'minor', 'major', 'severe']) AS predicted
          FROM (SELECT unnest(['on_time', 'minor', 'major', 'severe']) AS actual))
    LEFT JOIN banded ON bands = [actual, predicted]
    GROUP BY ALL
), margins AS (
    SELECT *, (SELECT count(*) FROM banded WHERE bands = [actual, actual]) AS correct,
           (SELECT count(*) FROM banded WHERE bands[2] = actual) AS called,
           (SELECT count(*) FROM banded WHERE bands[1] = actual) AS members
    FROM cells
)
SELECT actual, predicted, n_flights, correct / greatest(called, 1) AS precision,
       correct / greatest(members, 1) AS recall, 2 * correct / greatest(called + members, 1) AS f1,
       (SELECT coalesce(avg((bands[1] = bands[2])::INT), 0) FROM banded) AS accuracy
FROM margins
