WITH days AS (
    SELECT fl_date, count(*) AS flight_count,
           count(*) FILTER (is_dep_delayed = 'YES') AS dep_delayed_count,
           count(*) FILTER (is_arr_delayed = 'YES') AS arr_delayed_count
    FROM (SELECT DISTINCT * FROM flights) WHERE cancelled = 0 AND fl_date IS NOT NULL
    GROUP BY fl_date
)
SELECT today.*, earlier.dep_delayed_count AS dep_delayed_week_before
FROM days today LEFT JOIN days earlier ON earlier.fl_date = today.fl_date - 7
