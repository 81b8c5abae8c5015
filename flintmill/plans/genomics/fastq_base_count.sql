WITH reads AS (FROM sequence_lines WHERE file_name LIKE '%.fastq' AND line_no % 4 = 2)
SELECT lower(letter) AS symbol, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(raw_line, '[A-Za-z]')) AS letter FROM reads)
GROUP BY symbol
UNION ALL
SELECT 'reads', count(*) FROM reads
