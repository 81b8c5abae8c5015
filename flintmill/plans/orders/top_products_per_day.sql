WITH revenue AS (
    SELECT o_orderdate::DATE AS order_date, l_partkey AS product_id,
           sum(coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2)), 0)) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_orderstatus = 'F' AND o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY order_date ORDER BY revenue DESC)::INT AS revenue_rank
FROM revenue
QUALIFY revenue_rank <= 5
