WITH links AS (
    SELECT DISTINCT least(start_station, end_station) AS lo, greatest(start_station, end_station) AS hi
    FROM bike_trips WHERE start_station IS NOT NULL AND end_station IS NOT NULL
), corners AS (
    SELECT unnest([ab.lo, ab.hi, bc.hi]) AS corner
    FROM links ab JOIN links bc ON ab.hi = bc.lo JOIN links ac ON ac.lo = ab.lo AND ac.hi = bc.hi
    WHERE ab.lo < ab.hi AND bc.lo < bc.hi
)
SELECT station, count(corner) AS n_triangles
FROM (SELECT DISTINCT unnest([lo, hi]) AS station FROM links) LEFT JOIN corners ON corner = station
GROUP BY station
