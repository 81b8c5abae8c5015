SELECT o_orderstatus, o_orderpriority,
       ['cell', 'status', 'priority'][grouping(o_orderstatus, o_orderpriority) + 1] AS grain,
       count(*) AS n_orders, sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(38, 2))) AS total_price
FROM orders
GROUP BY GROUPING SETS ((o_orderstatus, o_orderpriority), (o_orderstatus), (o_orderpriority))
