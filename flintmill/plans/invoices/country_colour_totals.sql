SELECT country, regexp_extract(description, 'BLACK|WHITE|RED|GREEN|BLUE') AS colour,
       count(*) AS n_lines, sum(quantity)::BIGINT AS total_quantity
FROM invoice_lines
WHERE colour <> ''
GROUP BY ALL
