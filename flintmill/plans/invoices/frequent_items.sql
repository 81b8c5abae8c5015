SELECT field, item, count(*) AS n_lines
FROM (SELECT unnest(['stock_code', 'quantity', 'customer_id', 'country_product']) AS field,
             unnest([stock_code, quantity::VARCHAR, customer_id::VARCHAR,
                     country || '|' || stock_code]) AS item
      FROM invoice_lines)
WHERE item IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) > (SELECT count(*) FROM invoice_lines)
