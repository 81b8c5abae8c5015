WITH edges AS (
    SELECT start_station AS src, end_station AS dst FROM bike_trips
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL
), busy AS (
    SELECT id, count(*) AS trips FROM (SELECT unnest([src, dst]) AS id FROM edges)
    GROUP BY id HAVING count(*) >= 10
), ends AS (
    SELECT unnest([src, dst]) AS station, unnest([dst, src]) AS other
    FROM (SELECT DISTINCT * FROM edges WHERE src <> dst)
)
SELECT station, count(*) AS n_routes, max(trips) AS busiest_neighbour_trips
FROM ends JOIN busy ON other = id
WHERE station IN (SELECT id FROM busy)
GROUP BY station
