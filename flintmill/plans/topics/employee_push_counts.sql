WITH events AS (
    SELECT if(json_valid(raw_line), raw_line, NULL)::JSON AS event
    FROM topic_lines WHERE topic = 'repo_events'
)
SELECT event ->> '$.actor.login' AS login, count(*) AS pushes
FROM events
WHERE (event ->> '$.type') = 'PushEvent' AND json_type(event, '$.actor.login') = 'VARCHAR'
  AND (event ->> '$.actor.login') IN (SELECT trim(login, ' ') FROM employees)
GROUP BY ALL
