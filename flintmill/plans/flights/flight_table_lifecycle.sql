WITH stages(stage, loads) AS (
    VALUES ('loaded', 1), ('appended', 2), ('truncated', 0), ('reloaded', 1), ('dropped', NULL)
),
objects(object_name) AS (VALUES ('managed'), ('external'), ('view')),
once AS (
    SELECT object_name, count(flight_id) AS n_rows, count(DISTINCT flight_id) AS n_flights,
           coalesce(sum(distance), 0)::BIGINT AS total_distance
    FROM objects LEFT JOIN flights ON object_name <> 'view' OR cancelled = 0
    GROUP BY object_name
)
SELECT stage, object_name, stage <> 'dropped' AS is_listed, n_rows * copies AS n_rows,
       n_flights * sign(copies) AS n_flights, total_distance * copies AS total_distance
FROM (SELECT *, if(object_name = 'external', 1, loads) AS copies FROM stages, once)
