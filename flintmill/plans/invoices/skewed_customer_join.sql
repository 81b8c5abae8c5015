SELECT invoice_no, stock_code, quantity, customer_id, customer_invoices, customer_since
FROM invoice_lines
LEFT JOIN (
    SELECT customer_id, count(DISTINCT invoice_no) AS customer_invoices,
           min(invoice_date) AS customer_since
    FROM invoice_lines GROUP BY customer_id
) USING (customer_id)
