SELECT word, count(*) AS occurrences
FROM (SELECT unnest(string_split(substr(raw_line, instr(raw_line, chr(9)) + 1), ' ')) AS word
      FROM topic_lines WHERE topic = 'messages' AND contains(raw_line, chr(9)))
WHERE word <> ''
GROUP BY word
