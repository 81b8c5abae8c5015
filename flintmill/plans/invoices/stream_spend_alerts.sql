SELECT country, count(*) AS n_lines, avg(spend) AS mean_spend, sum(spend) >= 100 * count(*) AS is_alert
FROM (SELECT country, quantity::DECIMAL(19, 0) * unit_price AS spend FROM invoice_lines)
WHERE spend IS NOT NULL
GROUP BY country
