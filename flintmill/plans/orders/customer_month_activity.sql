SELECT c_custkey, c_name, count(DISTINCT o_orderkey) AS n_orders,
       coalesce(sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2)))
                FILTER (o_orderstatus = 'F'), 0) AS revenue,
       count(o_orderkey) = 0 AS is_dormant
FROM customer
LEFT JOIN (FROM orders WHERE strftime(o_orderdate, '%Y%m') = '199801') ON o_custkey = c_custkey
LEFT JOIN lineitem ON l_orderkey = o_orderkey
GROUP BY c_custkey, c_name
