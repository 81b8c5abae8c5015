WITH states AS (
    SELECT stock_code, load_no, (description, brand, category, list_price) AS state
    FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY stock_code, load_no
                               ORDER BY changed_at DESC, change_id DESC) = 1
), steps AS (
    SELECT load_no, row_number() OVER timeline = 1 AS is_new,
           state IS NOT DISTINCT FROM lag(state) OVER timeline AS is_same
    FROM states WINDOW timeline AS (PARTITION BY stock_code ORDER BY load_no)
), outcomes AS (
    SELECT load_no, count(*) FILTER (is_new) AS n_inserted,
           count(*) FILTER (NOT is_new AND NOT is_same) AS n_updated,
           count(*) FILTER (NOT is_new AND is_same) AS n_unchanged
    FROM steps GROUP BY load_no
), loads AS (
    SELECT load_no, max(changed_at) AS last_changed_at, count(*) AS source_rows
    FROM product_changes GROUP BY load_no
)
SELECT *, (SELECT count(DISTINCT stock_code) FROM product_changes c
           WHERE c.load_no <= loads.load_no) AS table_rows
FROM loads JOIN outcomes USING (load_no)
