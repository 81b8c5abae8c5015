WITH lines AS (
    SELECT l_orderkey, count(*) AS n_lines, count(DISTINCT [l_linenumber]) AS n_numbers,
           sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2))) AS line_total
    FROM lineitem GROUP BY ALL
), keys AS (
    SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_orderkey IS NOT NULL AS is_listed,
           coalesce(n_lines, 0) AS n_lines, coalesce(line_total, 0) AS line_total, n_numbers,
           try_cast(o_totalprice::VARCHAR AS DECIMAL(38, 2)) AS stated
    FROM orders FULL JOIN lines ON o_orderkey = l_orderkey
), findings AS (
    SELECT 'repeated_line' AS check_name, * FROM keys WHERE n_numbers < n_lines
    UNION ALL SELECT 'orphan_lines', * FROM keys WHERE NOT is_listed
    UNION ALL SELECT 'no_lines', * FROM keys WHERE n_lines = 0
    UNION ALL SELECT 'wrong_total', * FROM keys
    WHERE is_listed AND n_lines > 0 AND (stated IS NULL OR abs(stated - line_total) > 0.01)
)
SELECT check_name, order_key, n_lines, line_total FROM findings
