WITH monthly AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS spend_month,
           sum(quantity::DECIMAL(19, 0) * unit_price) AS spent
    FROM invoice_lines WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT customer_id, first_seen,
           unnest((SELECT list(DISTINCT spend_month) FROM monthly)) AS spend_month
    FROM (SELECT customer_id, min(spend_month) AS first_seen FROM monthly GROUP BY customer_id)
), series AS (
    SELECT customer_id, spend_month, coalesce(spent, 0) AS spend, first_seen
    FROM grid LEFT JOIN monthly USING (customer_id, spend_month)
)
SELECT *, sum(spend) OVER so_far AS running_spend, avg(spend) OVER so_far AS running_mean,
       sum(spend) OVER (PARTITION BY customer_id, year(spend_month) ORDER BY spend_month)
           AS year_to_date
FROM series
WINDOW so_far AS (PARTITION BY customer_id ORDER BY spend_month)
