WITH products AS (
    SELECT p_partkey, p_name, p_type, count(l_orderkey) AS n_lines,
           coalesce(sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2))), 0) AS revenue
    FROM part LEFT JOIN lineitem ON l_partkey = p_partkey
    GROUP BY p_partkey, p_name, p_type
)
SELECT *, n_lines = 0 AS is_unsold,
       count(*) OVER (PARTITION BY p_type) AS category_products,
       sum(revenue) OVER (PARTITION BY p_type) AS category_revenue
FROM products
