WITH purchases AS (
    SELECT l_orderkey AS order_id, o_custkey AS customer_id, l_partkey AS product_id,
           l_quantity AS quantity,
           (coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(34, 2)), 0)
            * if(l_partkey = 25 AND isfinite(l_quantity) AND l_quantity > 1, 0.95, 1.00)
           )::DECIMAL(38, 4) AS price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL
)
SELECT *, 'purchase' AS kind FROM purchases
UNION ALL
SELECT order_id, customer_id, 70, 1, 0, 'free' FROM purchases
WHERE product_id = 81 AND isfinite(quantity) AND quantity >= 5
UNION ALL
(SELECT NULL, customer_id, 4, 1, 0, 'frequent' FROM purchases
 GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)
UNION ALL
(SELECT NULL, customer_id, 63, 1, 0, 'spender' FROM purchases
 GROUP BY customer_id ORDER BY sum(price) DESC, customer_id LIMIT 1)
