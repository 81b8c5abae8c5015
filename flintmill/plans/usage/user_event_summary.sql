SELECT user_id, count(*) AS n_events,
       first(event_type ORDER BY ts, event_id, event_type) AS first_event,
       last(event_type ORDER BY ts, event_id, event_type) AS last_event,
       count(DISTINCT code) AS n_codes, sum(DISTINCT code)::BIGINT AS code_sum
FROM (SELECT *, try_cast(if(json_valid(props), props, NULL) ->> '$.k' AS INT) AS code FROM events)
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
GROUP BY user_id
HAVING count(*) >= 2
