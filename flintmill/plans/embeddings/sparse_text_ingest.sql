SELECT label, dim, count(*) AS n_vectors, count(*) FILTER (v <> 0) AS n_nonzero, avg(v) AS mean_value
FROM (
    SELECT label, (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS v
    FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
)
GROUP BY label, dim
