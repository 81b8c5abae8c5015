WITH distances AS (
    SELECT DISTINCT flight_id, distance::BIGINT AS d FROM flights WHERE distance IS NOT NULL
), bins AS (
    SELECT lo, hi, unnest(range(if(lo = hi, 1, 11)))::INT AS bin_no
    FROM (SELECT min(d) AS lo, max(d) AS hi FROM distances HAVING count(*) > 0)
)
SELECT bin_no, lo + bin_no * (hi - lo) / 11 AS lower_edge,
       lo + (bin_no + 1) * (hi - lo) / 11 AS upper_edge,
       (SELECT count(*) FROM distances
        WHERE (d - lo) * 11 >= bin_no * (hi - lo)
          AND ((d - lo) * 11 < (bin_no + 1) * (hi - lo) OR bin_no = 10 OR lo = hi)) AS n_flights
FROM bins
