WITH trades AS (
    SELECT try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS trade_time,
           try_cast(f[3] AS BIGINT) AS client_id, f[4] AS symbol,
           try_cast(f[5] AS DECIMAL(19, 0)) AS amount, try_cast(f[6] AS DECIMAL(10, 2)) AS price,
           f[7] AS side
    FROM (SELECT string_split(raw_line, ',') AS f FROM topic_lines WHERE topic = 'trades')
    WHERE len(f) = 7 AND f[1] ~ '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$' AND year(trade_time) > 0
      AND f[2] ~ '^\d{1,18}$' AND f[3] ~ '^\d{1,18}$' AND f[4] <> '' AND f[5] ~ '^\d{1,9}$'
      AND f[6] ~ '^\d{1,8}(\.\d{1,2})?$' AND f[7] IN ('B', 'S')
), panels AS (
    SELECT 'TOP5CLIENTS' AS metric,
           row_number() OVER (ORDER BY sum(amount * price) DESC, client_id)::INT AS place,
           client_id::VARCHAR AS item, sum(amount * price) AS total
    FROM trades GROUP BY client_id
    UNION ALL
    SELECT 'TOP5STOCKS', row_number() OVER (ORDER BY sum(amount) DESC, symbol)::INT, symbol,
           sum(amount)::DECIMAL(38, 2)
    FROM trades WHERE trade_time > (SELECT max(trade_time) FROM trades) - INTERVAL 60 MINUTE
    GROUP BY symbol
    UNION ALL SELECT 'BUYS', 1, NULL, count(*) FROM trades WHERE side = 'B'
    UNION ALL SELECT 'SELLS', 1, NULL, count(*) FROM trades WHERE side = 'S'
)
SELECT * FROM panels WHERE place <= 5
