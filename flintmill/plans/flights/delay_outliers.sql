WITH delays AS (
    SELECT DISTINCT flight_id, try_cast(arr_delay AS INT) AS delay FROM flights
    WHERE regexp_full_match(arr_delay, '-?[0-9]{1,9}')
), deviations AS (
    SELECT *, abs(delay - (SELECT median(delay) FROM delays)) AS deviation FROM delays
), scored AS (
    SELECT flight_id, delay,
           0.6745::DOUBLE * deviation / nullif((SELECT median(deviation) FROM deviations), 0)
               AS z_score
    FROM deviations
), flagged AS (
    SELECT *, coalesce(z_score > 2, false) AS is_outlier,
           delay > (SELECT quantile_cont(delay, 0.9) FROM delays) AS above_p90
    FROM scored
)
SELECT * FROM flagged WHERE is_outlier OR above_p90
