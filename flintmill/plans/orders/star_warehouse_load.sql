SELECT year(l_shipdate)::INT AS sale_year, month(l_shipdate)::INT AS sale_month,
       isodow(l_shipdate)::INT AS iso_weekday, r_name, p_type, count(*) AS n_lines,
       sum(coalesce(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2)), 0)) AS revenue
FROM lineitem
JOIN part ON l_partkey = p_partkey
JOIN supplier ON l_suppkey = s_suppkey
JOIN nation ON s_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
WHERE l_shipdate IS NOT NULL
GROUP BY ALL
