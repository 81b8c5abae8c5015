WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY creation_time, reading_id) AS place
    FROM activity_readings WHERE device IS NOT NULL AND creation_time IS NOT NULL AND isfinite(x)
)
SELECT device, (place + 499) // 500 AS block_no, max_by(reading_id, place) AS last_reading_id,
       if(abs(avg(x)) < 1e-9, 0, avg(x)) AS mean_x
FROM numbered
GROUP BY device, block_no
HAVING count(*) = 500
