WITH counted AS (
    SELECT doc_id, word, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]{3,}')) AS word
          FROM documents)
    GROUP BY ALL
), weighed AS (
    SELECT *, log10((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY word)) AS idf
    FROM counted
)
SELECT *, tf * idf AS tf_idf FROM weighed
