SELECT unnest(['active', CASE WHEN min(year(o_orderdate)) = 1999 THEN 'won'
                              WHEN max(year(o_orderdate)) = 1998 THEN 'lost'
                              ELSE 'kept' END]) AS segment,
       o_custkey
FROM orders
WHERE o_custkey IS NOT NULL AND year(o_orderdate) IN (1998, 1999)
GROUP BY o_custkey
