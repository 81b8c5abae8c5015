WITH cut AS (
    SELECT raw_line, nullif(strpos(raw_line, chr(9)), 0) AS tab
    FROM topic_lines
    WHERE topic = 'messages'
)
SELECT left(raw_line, tab - 1) AS label,
       len([piece FOR piece IN string_split(substr(raw_line, tab + 1), ' ')
            IF starts_with(piece, '#')])::INT AS n_tags,
       count(*) AS n_messages
FROM cut
GROUP BY ALL
