SELECT p_brand, count(*) AS n_products, exp(avg(ln(p_retailprice))) AS price_level
FROM part
WHERE isfinite(p_retailprice) AND p_retailprice > 0
GROUP BY p_brand
