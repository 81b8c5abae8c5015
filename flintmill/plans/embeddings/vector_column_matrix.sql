WITH cells AS (
    SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS v
    FROM embeddings WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
)
SELECT a.dim AS i, b.dim AS j, avg(a.v) AS mean_i, min(a.v) AS min_i, max(a.v) AS max_i,
       covar_samp(a.v, b.v) AS covariance,
       if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation,
       sum(a.v * b.v) / nullif(sqrt(sum(a.v * a.v) * sum(b.v * b.v)), 0) AS cosine
FROM cells a JOIN cells b ON a.vec_id = b.vec_id AND a.dim <= b.dim
GROUP BY i, j
