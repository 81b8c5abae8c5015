WITH requests AS (
    SELECT f[3] AS ip, try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M:%S.%g') AS seen
    FROM (SELECT string_split(raw_line, ' ') AS f FROM topic_lines WHERE topic = 'weblogs')
    WHERE f[1] ~ '^\d{4}-\d\d-\d\d$' AND f[2] ~ '^\d\d:\d\d:\d\d\.\d{3}$' AND year(seen) > 0
      AND NOT list_contains(f[:8], '') AND f[7] ~ '^\d{1,9}$' AND f[8] ~ '^\d{1,9}$'
), gaps AS (
    SELECT *, seen - lag(seen) OVER (PARTITION BY ip ORDER BY seen) > INTERVAL 5 MINUTE AS opens
    FROM requests
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY seen) AS session FROM gaps
)
SELECT ip, min(seen) AS session_start, max(seen) + INTERVAL 5 MINUTE AS session_end, count(*) AS hits
FROM numbered
GROUP BY ip, session
