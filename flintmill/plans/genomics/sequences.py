"""Base counts, k-mer frequencies and file inventories for DNA sequence files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import case_when
from flintmill.operators import sequences
from flintmill.operators.ranking import top_k_per_group
from flintmill.operators.skew import repartition_for_key_count, spread
from flintmill.plans import job
from flintmill.sources.file_trees import file_inventory, restore_files
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir, materialize_with_min_tasks


def _has_format(file_format: str) -> Column:
    return F.col("file_name").endswith(f".{file_format}")


@job
def fasta_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences and the occurrences of each DNA base in FASTA files."""
    lines = read_table(spark, data_dir, "sequence_lines").filter(_has_format("fasta"))
    return sequences.count_fasta_letters(lines, "raw_line")


@job
def fastq_base_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads and the occurrences of each DNA base in FASTQ files."""
    lines = read_table(spark, data_dir, "sequence_lines").filter(_has_format("fastq"))
    return sequences.count_fastq_letters(lines, "raw_line", "line_no")


def rank_kmers(lines: DataFrame, lengths: Sequence[int], n: int) -> DataFrame:
    """Return the top `n` k-mers per format and length from (file_name, line_no, raw_line) rows."""
    sequence = F.trim("raw_line")
    file_format = case_when(
        [
            (_has_format("fasta") & ~sequences.is_fasta_header(sequence), "fasta"),
            (_has_format("fastq") & sequences.is_fastq_sequence("line_no"), "fastq"),
        ]
    )
    bases = lines.select(
        file_format.alias("file_format"), sequence.alias("sequence")
    ).dropna()
    bases, n_partitions = repartition_for_key_count(
        bases, F.octet_length("sequence").cast("long") * len(lengths)
    )
    counts = sequences.count_kmers(bases, "sequence", lengths, by=["file_format"])
    ranked = top_k_per_group(
        counts, ["file_format", "k"], [F.desc("occurrences"), "kmer"], n
    )
    if n_partitions > 1:
        # The k-mer counts are much larger than the input, so they need more shuffle partitions.
        ranked = materialize_with_min_tasks(ranked, n_partitions)
    return ranked.select("file_format", "k", "place", "kmer", "occurrences")


@job
def top_kmers(
    spark: SparkSession, data_dir: str, *, lengths: Sequence[int] = (4, 12), n: int = 3
) -> DataFrame:
    """Find the most frequent k-mers of each given length, separately for FASTA and FASTQ files."""
    return rank_kmers(spread(read_table(spark, data_dir, "sequence_lines")), lengths, n)


@job
def sequence_file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "*.fasta",
    output_dir: str | None = None,
) -> DataFrame:
    """Restore the sequence files to a directory tree and list those matching `pattern`."""
    root_dir = resolve_output_dir(spark, "sequence-files", output_dir) + "/files"
    lines = read_table(spark, data_dir, "sequence_lines")
    restore_files(lines, root_dir, "file_name", "line_no", "raw_line")
    return file_inventory(spark, root_dir, pattern)
