WITH counted AS (
    SELECT lower(spelling) AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS spelling FROM documents)
    GROUP BY ALL
)
SELECT array_to_string(list_sort(string_split(word, '')), '') AS signature,
       list(word ORDER BY word) AS words, list(n ORDER BY word) AS counts
FROM counted
GROUP BY signature
HAVING count(*) > 1
