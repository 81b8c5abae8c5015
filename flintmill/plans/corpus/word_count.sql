SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(text, '[ \n\r]')) AS word FROM documents)
WHERE length(word) >= 3
GROUP BY word
HAVING count(*) >= 2
