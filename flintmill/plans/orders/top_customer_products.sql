WITH sales AS (
    SELECT c_custkey, c_name, l_partkey, date_trunc('month', o_orderdate)::DATE AS order_month,
           coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2)), 0) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL
    QUALIFY sum(amount) OVER (PARTITION BY c_custkey) >= 10000
), revenue AS (
    SELECT c_custkey, c_name, order_month, p_name, sum(amount) AS revenue
    FROM sales JOIN part ON l_partkey = p_partkey
    GROUP BY ALL
)
SELECT c_custkey, order_month,
       row_number() OVER (PARTITION BY c_custkey, order_month
                          ORDER BY revenue DESC, p_name NULLS LAST)::INT AS revenue_rank,
       c_name, p_name, revenue
FROM revenue
QUALIFY revenue_rank <= 3
