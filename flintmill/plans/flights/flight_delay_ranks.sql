WITH delayed AS (
    SELECT DISTINCT flight_id, fl_date, origin, try_cast(dep_delay AS INT) AS delay FROM flights
    WHERE cancelled = 0 AND is_dep_delayed = 'YES' AND regexp_full_match(dep_delay, '-?[0-9]{1,9}')
)
SELECT *, (rank() OVER by_delay)::INT AS sparse_rank, (dense_rank() OVER by_delay)::INT AS tight_rank,
       (row_number() OVER untied)::INT AS row_no, (ntile(4) OVER untied)::INT AS quartile,
       percent_rank() OVER by_delay AS relative_rank, cume_dist() OVER by_delay AS cumulative_share,
       max(delay) OVER whole AS group_max, avg(delay) OVER whole AS group_mean,
       delay > avg(delay) OVER whole AS above_mean
FROM delayed
WINDOW whole AS (PARTITION BY fl_date, origin),
       by_delay AS (PARTITION BY fl_date, origin ORDER BY delay DESC),
       untied AS (PARTITION BY fl_date, origin ORDER BY delay DESC, flight_id)
