SELECT country, invoice_no, count(*) AS n_lines, sum(quantity)::BIGINT AS total_quantity,
       sum(quantity::DECIMAL(19, 0) * unit_price) AS invoice_value,
       count(*) FILTER (quantity < 0) AS negative_lines,
       count(*) FILTER (quantity = 0) AS zero_lines,
       count(*) FILTER (quantity > 0) AS positive_lines,
       count(*) FILTER (unit_price > 0) = count(*) AS all_priced
FROM invoice_lines
GROUP BY country, invoice_no
