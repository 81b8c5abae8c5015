WITH monthly AS (
    SELECT *, strftime(fl_date, '%Y%m') AS flightmonth FROM flights
), restated AS (
    SELECT DISTINCT * FROM monthly
    WHERE cancelled = 0 AND flightmonth = (SELECT max(flightmonth) FROM monthly)
)
SELECT flightmonth, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_rows
FROM (FROM restated UNION ALL FROM monthly ANTI JOIN restated USING (flightmonth))
GROUP BY flightmonth
