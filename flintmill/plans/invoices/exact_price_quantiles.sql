SELECT country, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, quantile_cont(price, 0.9) AS p90
FROM (SELECT country, unit_price::DOUBLE AS price FROM invoice_lines WHERE unit_price IS NOT NULL)
GROUP BY country
