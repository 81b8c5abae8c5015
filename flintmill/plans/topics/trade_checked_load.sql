WITH split AS (
    SELECT line_id, string_split(raw_line, ',') AS f FROM topic_lines WHERE topic = 'trades'
), valid AS (
    SELECT line_id, try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS trade_time,
           try_cast(f[2] AS BIGINT) AS order_id, try_cast(f[3] AS BIGINT) AS client_id,
           f[4] AS symbol, try_cast(f[5] AS INT) AS amount,
           try_cast(f[6] AS DECIMAL(10, 2)) AS price, f[7] = 'B' AS is_buy
    FROM split
    WHERE len(f) = 7 AND f[1] ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$' AND year(trade_time) > 0
      AND f[2] ~ '^\d{1,18}$' AND f[3] ~ '^\d{1,18}$' AND f[4] <> '' AND f[5] ~ '^\d{1,9}$'
      AND f[6] ~ '^\d{1,8}(\.\d{1,2})?$' AND f[7] IN ('B', 'S')
)
SELECT line_id, trade_time IS NOT NULL AS is_valid, valid.* EXCLUDE (line_id)
FROM split LEFT JOIN valid USING (line_id)
