"""Tests that n-gram and k-mer counting is exact and partitioned by the keys-per-task limit."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flintmill import workspace
from flintmill.operators.skew import repartition_for_key_count
from flintmill.operators.text import count_ngrams
from flintmill.plans.genomics.sequences import rank_kmers
from flintmill.session import KEYS_PER_TASK, overridden, shuffle_partitions
from tests.support import assert_same_rows, get_physical_plan

# Synthetic data: nulls, blanks, duplicates, extra separators and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "one",
    "a b a b",
    "a b a b",
    " a  bc\rab c d\r\n\nA\tb é 𝔘 é ,",
]
SEQUENCE_LINES_SCHEMA = "file_name string, line_no long, raw_line string"


def get_repartition_count(df):
    """Return the partition count of the plan's xxhash64 repartition, or None if there is none."""
    match = re.search(
        r"hashpartitioning\(xxhash64\(.*\), (\d+)\), REPARTITION", get_physical_plan(df)
    )
    return match and int(match[1])


def test_oversized_partition_is_split_evenly(spark):
    df = spark.range(4_000, numPartitions=1)
    with overridden(spark, {KEYS_PER_TASK.key: 5_000}):
        repartitioned_df, n_partitions = repartition_for_key_count(df, F.lit(10))
    sizes = repartitioned_df.rdd.glom().map(len).collect()
    assert len(sizes) == n_partitions == 8 and sum(sizes) == 4_000 and max(sizes) < 600


def test_skips_repartition_within_key_limit(spark):
    df = spark.range(4_000, numPartitions=8)
    with overridden(spark, {KEYS_PER_TASK.key: 5_000}):
        assert repartition_for_key_count(df, F.lit(10)) == (df, 8)


@pytest.mark.parametrize("n_texts, expected", [(50, None), (500, 10), (1_500, 30)])
def test_ngram_partition_count_scales_with_input_size(spark, n_texts, expected):
    texts_df = spark.range(n_texts, numPartitions=1).selectExpr(
        "printf('word %07d', id) AS body"
    )
    with overridden(spark, {KEYS_PER_TASK.key: 100}):
        assert (
            get_repartition_count(count_ngrams(texts_df, "body", ["first", "second"]))
            == expected
        )


@pytest.mark.parametrize("keys_per_task", [1, KEYS_PER_TASK.default])
@pytest.mark.parametrize("names", ["x", "xy", "xyz"])
def test_ngram_counts_are_exact(spark, names, keys_per_task):
    lines = (
        line for text in EDGE_CASE_TEXTS for line in re.split("[\r\n]", text or "")
    )
    expected = Counter(
        ngram
        for words in (re.findall("[^ ]+", line) for line in lines)
        for ngram in zip(*(words[start:] for start in range(len(names))))
    )
    texts_df = spark.createDataFrame(
        [(text,) for text in EDGE_CASE_TEXTS], "body string"
    )
    with overridden(spark, {KEYS_PER_TASK.key: keys_per_task}):
        counts_df = count_ngrams(texts_df, "body", names)
    assert counts_df.columns == [*names, "occurrences"]
    assert_same_rows(counts_df, [(*ngram, count) for ngram, count in expected.items()])


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_empty_or_null_input_yields_no_bigrams(spark, rows):
    assert (
        count_ngrams(spark.createDataFrame(rows, "body string"), "body", "xy").collect()
        == []
    )


@pytest.mark.parametrize("n_lines, n_tasks", [(100, 12), (300, 36)])
def test_kmer_count_and_rank_partitions_scale_with_input_size(
    spark, monkeypatch, n_lines, n_tasks
):
    captured_dfs = []
    original_materialize = workspace.materialize
    original_partitions = shuffle_partitions(spark)

    def spy_materialize(df):
        captured_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(workspace, "materialize", spy_materialize)
    # Synthetic data: the same read on every line.
    columns = "'a.fasta' AS file_name", "id AS line_no", "'ACACAG' AS raw_line"
    with overridden(spark, {KEYS_PER_TASK.key: 100}):
        top_kmers_df = rank_kmers(
            spark.range(n_lines, numPartitions=1).selectExpr(*columns), [2, 6], 1
        )
    assert_same_rows(
        top_kmers_df,
        [("fasta", 2, 1, "AC", 2 * n_lines), ("fasta", 6, 1, "ACACAG", n_lines)],
    )
    [ranked_df] = (df for df in captured_dfs if df.sparkSession is spark)
    assert get_repartition_count(ranked_df) == n_tasks
    assert re.search(
        rf"hashpartitioning\(.*kmer#\d+, {n_tasks}\)", get_physical_plan(ranked_df)
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(ranked_df))
    assert (
        "coalesced" not in get_physical_plan(ranked_df)
        and shuffle_partitions(spark) == original_partitions
    )


@pytest.mark.parametrize("keys_per_task", [4, KEYS_PER_TASK.default])
def test_kmer_ranking_is_exact_for_edge_case_lines(spark, keys_per_task):
    # Synthetic data: a header, duplicates, nulls, short lines and quality scores resembling bases.
    lines = [
        *(
            ("a.fasta", 1, line)
            for line in (" >AAAA", " ACAC ", " ACAC ", "acN", "A", "", None)
        ),
        *(("b.fastq", line_no, "TTTG") for line_no in (2, 4, None)),
        (None, 2, "GGGG"),
    ]
    with overridden(spark, {KEYS_PER_TASK.key: keys_per_task}):
        top_kmers_df = rank_kmers(
            spark.createDataFrame(lines, SEQUENCE_LINES_SCHEMA), [2, 4], 3
        )
    fasta = [(2, 1, "AC", 4), (2, 2, "CA", 2), (2, 3, "ac", 1), (4, 1, "ACAC", 2)]
    fastq = [(2, 1, "TT", 2), (2, 2, "TG", 1), (4, 1, "TTTG", 1)]
    assert_same_rows(
        top_kmers_df,
        [("fasta", *row) for row in fasta] + [("fastq", *row) for row in fastq],
    )


def test_empty_input_yields_no_kmers(spark):
    assert (
        rank_kmers(spark.createDataFrame([], SEQUENCE_LINES_SCHEMA), [2], 3).collect()
        == []
    )
