WITH versions AS (
    SELECT *, changed_at::DATE AS valid_from FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY stock_code, changed_at::DATE
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT stock_code, valid_from,
       lead(valid_from, 1, DATE '9999-12-31') OVER timeline AS valid_to,
       (row_number() OVER timeline)::INT AS version_no,
       lead(valid_from) OVER timeline IS NULL AS is_current,
       change_id, description, brand, category, list_price
FROM versions
WINDOW timeline AS (PARTITION BY stock_code ORDER BY valid_from)
