SELECT customer_id, min(unit_price) AS min_price, max(unit_price) AS max_price,
       sum(quantity)::BIGINT AS total_quantity,
       sum(quantity::DECIMAL(19, 0) * unit_price) AS total_spent,
       total_spent::DOUBLE / nullif(total_quantity, 0) AS mean_price,
       list_sort(list_distinct(list(stock_code))) AS products
FROM invoice_lines
WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY customer_id
