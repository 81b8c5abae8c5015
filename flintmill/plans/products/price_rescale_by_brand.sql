WITH prices AS (SELECT *, if(isfinite(p_retailprice), p_retailprice, NULL) AS price FROM part)
SELECT p_partkey, p_brand,
       100 * (price - min(price) OVER brand)
           / nullif(max(price) OVER brand - min(price) OVER brand, 0) AS scaled_price
FROM prices
WINDOW brand AS (PARTITION BY p_brand)
