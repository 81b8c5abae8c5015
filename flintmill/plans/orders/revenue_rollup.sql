WITH sales AS (
    SELECT o_orderkey, year(o_orderdate)::INT AS order_year,
           strftime(o_orderdate, '%Y%m') AS order_month, o_orderdate::DATE AS order_date,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2)), 0) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_orderstatus = 'F' AND o_orderdate IS NOT NULL
)
SELECT CASE grouping(order_year, order_month, order_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       order_year, order_month, order_date,
       count(DISTINCT o_orderkey) AS order_count, sum(amount) AS revenue
FROM sales
GROUP BY ROLLUP (order_year, order_month, order_date)
HAVING count(*) > 0
