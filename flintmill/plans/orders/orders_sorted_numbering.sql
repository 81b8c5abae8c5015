WITH numbered AS (
    SELECT o_orderkey, row_number() OVER by_price AS price_position,
           ntile(4) OVER by_price AS quartile,
           row_number() OVER (ORDER BY o_orderdate NULLS LAST, o_orderkey) AS date_position
    FROM orders
    WINDOW by_price AS (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey)
)
SELECT p.o_orderkey, p.price_position, p.quartile::INT AS quartile, d.o_orderkey AS paired_orderkey
FROM numbered p JOIN numbered d ON p.price_position = d.date_position
