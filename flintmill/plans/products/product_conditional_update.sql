SELECT stock_code, description, category,
       if(description LIKE 'RED%', round(list_price * 0.95, 2), list_price)::DECIMAL(10, 2)
           AS list_price,
       coalesce(description LIKE 'RED%', false) AS was_updated
FROM product_changes
QUALIFY row_number() OVER (PARTITION BY stock_code
                           ORDER BY load_no DESC, changed_at DESC, change_id DESC) = 1
