SELECT 'version' AS as_of, stock_code, change_id, description, category, list_price
FROM product_changes WHERE load_no <= 12
QUALIFY row_number() OVER (PARTITION BY stock_code
                           ORDER BY load_no DESC, changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT 'time', stock_code, change_id, description, category, list_price
FROM product_changes WHERE changed_at <= TIMESTAMP '2011-01-01'
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY changed_at DESC, change_id DESC) = 1
