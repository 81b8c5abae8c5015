SELECT strftime(o_orderdate, '%Y%m')::INT AS order_month, nullif(o_orderstatus, '') AS o_orderstatus,
       count(*) AS n_orders,
       sum(coalesce(try_cast(o_totalprice::VARCHAR AS DECIMAL(38, 2)), 0)) AS total_price
FROM orders
GROUP BY ALL
