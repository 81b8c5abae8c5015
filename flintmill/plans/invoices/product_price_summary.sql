WITH days AS (
    SELECT stock_code, invoice_date::DATE AS sale_date, max(unit_price) AS high,
           sum(quantity)::BIGINT AS volume
    FROM invoice_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
      AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT stock_code, year(sale_date)::INT AS sale_year, count(*) AS n_days, max(high) AS max_high,
       first(sale_date ORDER BY high DESC, sale_date) AS peak_day, avg(high) AS mean_high,
       100 * avg((high > 80)::INT) AS pct_days_above,
       min(volume) AS min_volume, max(volume) AS max_volume,
       CASE WHEN min(high) = max(high) OR min(volume) = max(volume) THEN NULL
            WHEN abs(corr(high, volume)) < 1e-6 THEN 0
            ELSE corr(high, volume) END AS high_volume_corr
FROM days
GROUP BY stock_code, sale_year
