SELECT CASE grouping(sale_date, country, customer_id)
           WHEN 1 THEN 'date_country' WHEN 3 THEN 'date' WHEN 5 THEN 'country'
           WHEN 6 THEN 'customer_product' ELSE 'all' END AS grain,
       sale_date, country, customer_id, stock_code,
       count(*) AS n_lines, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, invoice_date::DATE AS sale_date FROM invoice_lines)
GROUP BY GROUPING SETS ((sale_date, country), (sale_date), (country), (), (customer_id, stock_code))
HAVING count(*) > 0
