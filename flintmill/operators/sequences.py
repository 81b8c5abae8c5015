"""Letter and k-mer counts over the lines of FASTA and FASTQ files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column
from flintmill.functions.text import substrings
from flintmill.operators.text import count_characters

FASTA_HEADER = ">"
FASTQ_RECORD_LINES = 4

# Sentinel emitted once per record, so that letters and records are counted in a single scan.
_RECORD_MARKER = "\n"


def is_fasta_header(line: ColumnOrName) -> Column:
    """Check whether a FASTA line is a sequence header."""
    return as_column(line).startswith(FASTA_HEADER)


def is_fastq_sequence(line_no: ColumnOrName) -> Column:
    """Identify FASTQ sequence lines by line number, since quality strings can look like bases."""
    return as_column(line_no) % FASTQ_RECORD_LINES == 2


def _strip_record_marker(line_col: str) -> Column:
    return F.replace(F.col(line_col), F.lit(_RECORD_MARKER))


def _count_letters(
    lines: DataFrame, marked_text: Column, record_label: str
) -> DataFrame:
    symbol = F.col("symbol")
    zero_record_count = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(_RECORD_MARKER).alias("symbol"), F.col("id").alias("occurrences")
    )
    lowercase = F.char(F.ascii(symbol).bitwiseOR(ord("a") - ord("A")))
    normalized_symbol = F.when(symbol == _RECORD_MARKER, record_label).otherwise(
        lowercase
    )
    return (
        count_characters(lines, marked_text)
        .unionByName(zero_record_count)
        .filter(symbol.rlike("[A-Za-z]") | (symbol == _RECORD_MARKER))
        .groupBy(normalized_symbol.alias("symbol"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def count_fasta_letters(lines: DataFrame, line_col: str) -> DataFrame:
    """Count `occurrences` of each lowercased letter, and of headers as the symbol `sequences`."""
    marked = F.when(is_fasta_header(line_col), _RECORD_MARKER).otherwise(
        _strip_record_marker(line_col)
    )
    counts = _count_letters(lines, marked, "sequences")
    return counts.withColumn("is_base", F.col("symbol").isin("a", "c", "g", "t"))


def count_fastq_letters(lines: DataFrame, line_col: str, line_no_col: str) -> DataFrame:
    """Count `occurrences` of each lowercased letter, and of records as the symbol `reads`."""
    marked = F.concat(F.lit(_RECORD_MARKER), _strip_record_marker(line_col))
    return _count_letters(lines.filter(is_fastq_sequence(line_no_col)), marked, "reads")


def count_kmers(
    lines: DataFrame, sequence_col: str, lengths: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count `occurrences` of each `kmer` of each length `k` per group. K-mers never span lines."""
    kmers = F.concat(*(substrings(sequence_col, k) for k in sorted(set(lengths))))
    return (
        lines.select(*by, F.explode(kmers).alias("kmer"))
        .groupBy(*by, "kmer")
        .agg(F.length("kmer").alias("k"), F.count("*").alias("occurrences"))
    )
