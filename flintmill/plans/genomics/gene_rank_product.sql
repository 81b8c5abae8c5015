WITH scores AS (
    SELECT study, gene_id, abs(sum((biomarker_value * 1000)::BIGINT)) / count(*) AS score
    FROM gene_values WHERE gene_id IS NOT NULL AND biomarker_value IS NOT NULL
    GROUP BY ALL
), ranks AS (
    SELECT gene_id, row_number() OVER (PARTITION BY study ORDER BY score DESC, gene_id) AS place
    FROM scores
)
SELECT gene_id, count(*) AS n_studies, exp(avg(ln(place))) AS rank_product
FROM ranks
GROUP BY gene_id
