WITH bought AS (
    SELECT customer_id, stock_code, bool_or(year(invoice_date) = 2010) AS earlier,
           bool_or(year(invoice_date) = 2011) AS later
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND year(invoice_date) IN (2010, 2011)
    GROUP BY customer_id, stock_code
)
SELECT customer_id,
       coalesce(list(stock_code ORDER BY stock_code) FILTER (earlier), []) AS products_2010,
       coalesce(list(stock_code ORDER BY stock_code) FILTER (later), []) AS products_2011,
       count(*) AS n_either, count(*) FILTER (earlier AND later) AS n_both,
       count(*) FILTER (NOT later) AS n_dropped, count(*) FILTER (NOT earlier) AS n_new
FROM bought
GROUP BY customer_id
