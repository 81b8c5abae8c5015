WITH sequences AS (
    SELECT right(file_name, 5) AS file_format, trim(raw_line, ' ') AS bases, unnest([4, 12]) AS k
    FROM sequence_lines
    WHERE (file_name LIKE '%.fasta' AND trim(raw_line, ' ') NOT LIKE '>%')
       OR (file_name LIKE '%.fastq' AND line_no % 4 = 2)
), counted AS (
    SELECT file_format, k, substr(bases, start, k) AS kmer, count(*) AS occurrences
    FROM (SELECT *, unnest(range(1, length(bases) - k + 2)) AS start FROM sequences)
    GROUP BY ALL
)
SELECT file_format, k,
       row_number() OVER (PARTITION BY file_format, k ORDER BY occurrences DESC, kmer)::INT AS place,
       kmer, occurrences
FROM counted
QUALIFY place <= 3
