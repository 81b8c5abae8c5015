WITH events AS (
    SELECT line_id, if(json_valid(raw_line), raw_line, NULL)::JSON AS event
    FROM topic_lines WHERE topic = 'repo_events'
), commits AS (
    SELECT line_id, event, unnest(event -> '$.payload.commits[*]') AS element,
           generate_subscripts(event -> '$.payload.commits[*]', 1) - 1 AS commit_no
    FROM events WHERE (event ->> '$.type') = 'PushEvent'
)
SELECT line_id, commit_no::INT AS commit_no,
       if(json_type(event, '$.actor.login') = 'VARCHAR', event ->> '$.actor.login', NULL) AS login,
       if(json_type(event, '$.repo.name') = 'VARCHAR', event ->> '$.repo.name', NULL) AS repo_name,
       if((event ->> '$.created_at') ~ '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$',
          try_strptime(event ->> '$.created_at', '%Y-%m-%dT%H:%M:%SZ'), NULL) AS created_at,
       if(json_type(element, '$.message') = 'VARCHAR', element ->> '$.message', NULL) AS message,
       if(json_type(element, '$.distinct') = 'BOOLEAN', (element ->> '$.distinct') = 'true', NULL)
           AS is_distinct,
       json_object('message', message, 'distinct', is_distinct)::VARCHAR AS commit_json
FROM commits
