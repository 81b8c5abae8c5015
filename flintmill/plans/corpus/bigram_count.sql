WITH lines AS (
    SELECT regexp_extract_all(unnest(regexp_split_to_array(text, '[\n\r]')), '[^ ]+') AS words
    FROM documents
)
SELECT first_word, second_word, count(*) AS occurrences
FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word
      FROM lines WHERE len(words) > 1)
GROUP BY ALL
