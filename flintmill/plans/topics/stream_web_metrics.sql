WITH requests AS (
    SELECT try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S.%g') AS request_time,
           f[5] AS url, try_cast(f[7] AS INT) AS status
    FROM (SELECT string_split(raw_line, ' ') AS f FROM topic_lines WHERE topic = 'weblogs')
    WHERE f[1] ~ '^\d{4}-\d\d-\d\d$' AND f[2] ~ '^\d\d:\d\d:\d\d\.\d{3}$' AND year(request_time) > 0
      AND NOT list_contains(f[:8], '') AND f[7] ~ '^\d{1,9}$' AND f[8] ~ '^\d{1,9}$'
), metrics AS (
    SELECT date_trunc('second', request_time) AS event_second,
           unnest(['REQ', if(status BETWEEN 400 AND 599, 'ERR', NULL),
                   'AD#' || regexp_extract_all(url, '/ads/([0-9]+)/[0-9]+/clickfw', 1)[-1]]) AS metric
    FROM requests
)
SELECT event_second, metric, count(*) AS n FROM metrics WHERE metric IS NOT NULL GROUP BY ALL
