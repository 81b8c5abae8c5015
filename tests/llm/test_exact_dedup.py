"""Test exact deduplication against a Python reference, and check its Bloom filter's accuracy."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flintmill.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    exact_duplicates,
)
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

ROWS = make_edge_case_rows() + [
    (n, "hot" if n % 3 == 0 else f"text {n * n % 701}") for n in range(600)
]


def get_max_id_by_text() -> dict[str, int | None]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""] += [] if doc_id is None else [doc_id]
    return {text: max(doc_ids, default=None) for text, doc_ids in ids_by_text.items()}


@pytest.mark.parametrize("max_filter_blocks", [1, 2**20])
def test_groups_are_exact_regardless_of_filter_saturation(
    spark, as_if_large, max_filter_blocks
):
    result = exact_duplicates(
        with_conflicting_columns(create_df(spark, ROWS)), max_filter_blocks
    )
    max_id_by_text = get_max_id_by_text()
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected, kept_texts = [], set()
    for doc_id, text in ((doc_id, text or "") for doc_id, text in ROWS):
        is_kept = doc_id == max_id_by_text[text] and text not in kept_texts
        kept_texts |= {text} if is_kept else set()
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (doc_id, max_id_by_text[text], group_sizes[text], is_kept, digest)
        )
    assert_same_rows(result, expected)
    assert "Python" not in get_physical_plan(result)


def test_bloom_filter_has_no_false_negatives_and_skips_shuffle_for_unique_rows(spark):
    n_copies = F.when(F.col("id") < 600, F.col("id") % 6 + 2).otherwise(1).cast("int")
    df = spark.range(30_000).withColumn(
        "digest", F.explode(F.array_repeat("id", n_copies))
    )
    unique_df, candidates_df = DuplicateBloomFilter(df).split(df)
    assert unique_df.filter("id < 600").isEmpty()
    assert candidates_df.filter("id >= 600").count() < 1_500
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_deduplication_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(create_df(spark, ROWS))
    result = drop_exact_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select(F.coalesce("text", F.lit("")), "doc_id"),
        get_max_id_by_text().items(),
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(create_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_df(spark, [])).collect() == []
