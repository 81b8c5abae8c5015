WITH cells AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS v
    FROM embeddings WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
), dims AS (
    SELECT dim, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd, max(abs(v)) AS magnitude
    FROM cells GROUP BY dim
)
SELECT vec_id, dim, if(lo = hi, 0, v / sd) AS standard,
       if(lo = hi, 7.5, 5 + 5 * (v - lo) / (hi - lo)) AS min_max,
       if(magnitude = 0, 0, v / magnitude) AS max_abs
FROM cells JOIN dims USING (dim)
