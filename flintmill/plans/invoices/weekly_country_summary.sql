WITH weeks AS (
    SELECT country, week(invoice_date)::INT AS week_number,
           count(DISTINCT invoice_no) AS n_invoices,
           sum(coalesce(quantity, 0))::BIGINT AS total_quantity,
           sum(coalesce(quantity::DECIMAL(19, 0) * unit_price, 0)) AS invoice_value
    FROM invoice_lines WHERE year(invoice_date) = 2010
    GROUP BY ALL
)
SELECT *,
       sum(invoice_value) OVER (PARTITION BY country ORDER BY week_number ROWS 2 PRECEDING)
           AS running_total,
       invoice_value = max(invoice_value) OVER (PARTITION BY country) AS is_best_week
FROM weeks
