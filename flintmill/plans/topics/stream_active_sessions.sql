WITH sightings AS (
    SELECT DISTINCT try_strptime(f[1] || ' ' || f[2][:8], '%Y-%m-%d %H:%M:%S') AS seen,
           f[4] AS session
    FROM (SELECT string_split(raw_line, ' ') AS f FROM topic_lines WHERE topic = 'weblogs')
    WHERE f[1] ~ '^\d{4}-\d\d-\d\d$' AND f[2] ~ '^\d\d:\d\d:\d\d\.\d{3}$' AND year(seen) > 0
      AND NOT list_contains(f[:8], '') AND f[7] ~ '^\d{1,9}$' AND f[8] ~ '^\d{1,9}$'
)
SELECT event_second, count(DISTINCT session) AS active_sessions
FROM (SELECT DISTINCT seen AS event_second FROM sightings)
JOIN sightings ON seen BETWEEN event_second - INTERVAL 120 SECOND AND event_second
GROUP BY event_second
