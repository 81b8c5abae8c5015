SELECT customer_id, invoice_date::DATE::TIMESTAMP AS window_start, count(*) AS n_lines,
       sum(quantity::DECIMAL(19, 0) * unit_price) AS total_cost
FROM invoice_lines
WHERE invoice_date IS NOT NULL
GROUP BY ALL
