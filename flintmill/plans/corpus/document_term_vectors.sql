WITH counts AS (
    SELECT doc_id, term, count(*) AS term_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^ \t-\r]+')) AS term FROM documents)
    WHERE term NOT IN ('a', 'an', 'and', 'as', 'at', 'by', 'for', 'in', 'is', 'it', 'of', 'on',
                       'the', 'to', 'with')
    GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index,
           ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term HAVING count(*) >= 2
    QUALIFY term_index < 500
)
SELECT doc_id, term_index, term, term_count, term_count * idf AS weight
FROM counts JOIN vocabulary USING (term)
