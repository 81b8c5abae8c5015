WITH lines AS (
    SELECT *, coalesce(country NOT IN ('Ostrevia', 'Kelmark', 'Dorvane'), true) AS is_other
    FROM invoice_lines
)
SELECT invoice_date::DATE AS sale_date,
       (sum(quantity) FILTER (country = 'Ostrevia'))::BIGINT AS ostrevia_quantity,
       (sum(quantity) FILTER (country = 'Kelmark'))::BIGINT AS kelmark_quantity,
       (sum(quantity) FILTER (country = 'Dorvane'))::BIGINT AS dorvane_quantity,
       (sum(quantity) FILTER (is_other))::BIGINT AS other_quantity,
       count(*) FILTER (country = 'Ostrevia') AS ostrevia_lines,
       count(*) FILTER (country = 'Kelmark') AS kelmark_lines,
       count(*) FILTER (country = 'Dorvane') AS dorvane_lines,
       count(*) FILTER (is_other) AS other_lines
FROM lines
GROUP BY sale_date
