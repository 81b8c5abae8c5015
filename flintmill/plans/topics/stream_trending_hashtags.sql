WITH words AS (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS slot,
           unnest(string_split(substr(raw_line, instr(raw_line, chr(9)) + 1), ' ')) AS word
    FROM topic_lines WHERE topic = 'messages' AND contains(raw_line, chr(9))
), uses AS (
    SELECT unnest([slot, slot - INTERVAL 10 SECOND]) AS window_start, lower(word) AS tag
    FROM words WHERE word LIKE '#%'
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, tag)::INT AS place,
       tag, count(*) AS occurrences
FROM uses
GROUP BY window_start, tag
QUALIFY place <= 10
