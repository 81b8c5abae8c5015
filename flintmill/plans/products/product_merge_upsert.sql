WITH sides AS (
    SELECT *, load_no = (SELECT min(load_no) FROM product_changes) AS is_target FROM product_changes
), latest AS (
    FROM sides
    QUALIFY row_number() OVER (PARTITION BY stock_code, is_target
                               ORDER BY load_no DESC, changed_at DESC, change_id DESC) = 1
), t AS (FROM latest WHERE is_target), s AS (FROM latest WHERE NOT is_target)
SELECT stock_code, if(s.description <> t.description, s.description, t.description) AS description,
       t.brand, t.category, t.list_price,
       if(s.description <> t.description, 'updated', 'kept') AS merge_action
FROM t LEFT JOIN s USING (stock_code)
UNION ALL
SELECT stock_code, description, brand, category, list_price, 'inserted'
FROM s ANTI JOIN t USING (stock_code)
