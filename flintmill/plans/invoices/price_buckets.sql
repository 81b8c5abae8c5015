WITH sorted AS (
    SELECT unit_price, row_number() OVER (ORDER BY unit_price) AS place, count(*) OVER () AS n
    FROM invoice_lines WHERE unit_price IS NOT NULL
), cuts AS (
    SELECT DISTINCT unit_price AS cut FROM sorted
    WHERE place IN ((n + 4) // 5, (2 * n + 4) // 5, (3 * n + 4) // 5, (4 * n + 4) // 5)
)
SELECT unit_price, count(*) AS n_lines,
       CASE WHEN unit_price NOT BETWEEN -1 AND 600 THEN NULL WHEN unit_price < 5 THEN 0
            WHEN unit_price < 10 THEN 1 WHEN unit_price < 250 THEN 2 ELSE 3 END AS fixed_bucket,
       (SELECT count(*) FROM cuts WHERE cut <= unit_price)::INT AS quantile_bucket
FROM sorted
GROUP BY unit_price
