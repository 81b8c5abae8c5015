WITH lines AS (
    SELECT raw_line, raw_line LIKE '>%' AS is_header FROM sequence_lines
    WHERE file_name LIKE '%.fasta'
)
SELECT lower(letter) AS symbol, count(*) AS occurrences, symbol IN ('a', 'c', 'g', 't') AS is_base
FROM (SELECT unnest(regexp_extract_all(raw_line, '[A-Za-z]')) AS letter FROM lines
      WHERE NOT is_header)
GROUP BY symbol
UNION ALL
SELECT 'sequences', count(*), false FROM lines WHERE is_header
