WITH edges AS (
    SELECT start_station AS src, end_station AS dst, rider_type FROM bike_trips
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL
), degrees AS (
    SELECT station, count(*) FILTER (src = station) AS out_degree,
           count(*) FILTER (dst = station) AS in_degree,
           in_degree / nullif(out_degree, 0) AS degree_ratio,
           count(DISTINCT if(src = station, dst, src)) FILTER (src <> dst) AS n_neighbours,
           count(*) FILTER (rider_type = 'Subscriber') AS subscriber_trips
    FROM (SELECT *, unnest(list_distinct([src, dst])) AS station FROM edges)
    GROUP BY station
), favourites AS (
    SELECT src AS station, dst AS top_destination, count(*) AS top_destination_trips
    FROM edges GROUP BY src, dst
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst) = 1
)
SELECT * FROM degrees LEFT JOIN favourites USING (station)
