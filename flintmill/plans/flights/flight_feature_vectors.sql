WITH usable AS (
    SELECT DISTINCT flight_id, carrier, taxi_out, distance, (is_arr_delayed = 'YES')::INT AS label
    FROM flights
    WHERE carrier IS NOT NULL AND taxi_out IS NOT NULL AND distance IS NOT NULL AND label IS NOT NULL
), carriers AS (
    SELECT carrier, (row_number() OVER (ORDER BY count(*) DESC, carrier) - 1)::INT AS carrier_index,
           count(*) OVER () AS k
    FROM usable GROUP BY carrier
)
SELECT flight_id, label, carrier_index, carrier AS decoded_carrier,
       ([(i = carrier_index)::INT FOR i IN range(k - 1)] || [taxi_out, distance]
        || [if(i = carrier_index, distance, 0) FOR i IN range(k)])::DOUBLE[] AS features
FROM usable JOIN carriers USING (carrier)
