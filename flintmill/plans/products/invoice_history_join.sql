WITH versions AS (
    SELECT *, changed_at::DATE AS valid_from FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY stock_code, changed_at::DATE
                               ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT invoice_no, l.stock_code, invoice_date, quantity, unit_price,
       valid_from, change_id, category, list_price
FROM invoice_lines l
ASOF JOIN versions v ON l.stock_code = v.stock_code AND l.invoice_date::DATE >= v.valid_from
WHERE invoice_date IS NOT NULL
