WITH hits AS (
    SELECT regexp_extract(coalesce(raw_line, ''),
        '^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "',
        ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h', 'i', 'referrer']).referrer AS referrer
    FROM topic_lines WHERE topic = 'access'
)
SELECT array_to_string(string_split(referrer, '/')[:3], '/') AS referrer_site, count(*) AS hits
FROM hits
WHERE referrer <> '-'
GROUP BY ALL
