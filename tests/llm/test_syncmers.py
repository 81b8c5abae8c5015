"""Tests for closed syncmers against a reference implementation, and for positional matching."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flintmill.llm.syncmers import (
    extract_anchors,
    from_fingerprint,
    anchor_similarity,
    shared_passages,
    to_fingerprint,
)
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def chained_hash(words: list[str]) -> int:
    """Return Spark's xxhash64 of the array of word hashes, as an unsigned integer."""
    seed = 42
    for word in words:
        seed = xxh64_intdigest(
            xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), seed
        )
    return seed


def reference_anchors(words: list[str], k: int, s: int) -> list[tuple]:
    def hash_smer(start: int) -> int:
        smer = words[start : start + s]
        return (
            xxh64_intdigest(smer[0].encode(), 42) if s == 1 else chained_hash(smer)
        ) ^ 2**63

    starts = [
        start
        for start in range(len(words) - k + 1)
        if min(map(hash_smer, range(start, start + k - s + 1)))
        in (hash_smer(start), hash_smer(start + k - s))
    ]
    anchors = [
        (chained_hash(words[start : start + k]) >> 24, start) for start in starts
    ]
    return anchors or [(chained_hash(words) >> 24, 0)]


def compare_pairs(spark, pairs):
    texts_df = create_df(
        spark, [tuple(map(" ".join, pair)) for pair in pairs], "a string, b string"
    )
    anchors_df = texts_df.select(
        extract_anchors("a").alias("a"), extract_anchors("b").alias("b")
    )
    return anchors_df.select(
        anchor_similarity("a", "b"),
        anchor_similarity("b", "a"),
        shared_passages("a", "b"),
    ).collect()


@pytest.mark.parametrize(("k", "s"), [(5, 1), (8, 3), (2, 1)])
def test_anchors_match_reference(spark, k, s):
    rng = random.Random(k)
    texts = [
        generate_words(rng, n, vocab_size)
        for n in [*range(12), 300]
        for vocab_size in (3, 999)
    ]
    docs = create_df(spark, [(n, " \n".join(words)) for n, words in enumerate(texts)])
    for n, anchors in docs.select("doc_id", extract_anchors("text", k, s)).collect():
        assert list(map(tuple, anchors)) == reference_anchors(texts[n], k, s)
        assert all(
            curr.start - prev.start <= k - s for prev, curr in zip(anchors, anchors[1:])
        )


def test_shared_passage_is_located_regardless_of_context(spark):
    rng = random.Random(1)
    passages = [generate_words(rng, 8) for _ in range(40)]
    pairs = [
        (generate_words(rng, 20) + passage, generate_words(rng, 3) + passage + ["x"])
        for passage in passages
    ]
    for _, _, [match] in compare_pairs(spark, pairs):
        assert match.left_start - match.right_start == 17 and match.left_start >= 20


def test_similarity_reflects_overlap_and_order(spark):
    rng = random.Random(2)
    a, b, c = (generate_words(rng, 300) for _ in range(3))
    identical_pairs = [(words, words) for words in (a, ["x"] * 99, [])]
    rows = compare_pairs(
        spark, [*identical_pairs, (a + b, b + a), (a + b, a + c), (a, c), (a, [])]
    )
    assert all(forward == backward for forward, backward, _ in rows)
    *identical, swapped, half_overlap, disjoint, empty = (row[0] for row in rows)
    assert (
        identical == [1, 1, 1]
        and 0.97 < swapped < 1
        and 0.45 < half_overlap < 0.55
        and disjoint == empty == 0
    )


def test_text_without_spaces_uses_character_anchors(spark):
    text = "".join(map(chr, range(0x4E00, 0x4EC8)))
    [(similarity, _, _)] = compare_pairs(spark, [([text], [text[:100] + text[:99:-1]])])
    assert 0.4 < similarity < 0.6


def test_edge_case_fingerprints_round_trip_without_python_udfs(spark):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_rows())).withColumn(
        "found", extract_anchors("text")
    )
    decoded_anchors = from_fingerprint(to_fingerprint("found"))
    result = docs.select(
        F.col("found") == decoded_anchors, anchor_similarity("found", "found")
    )
    assert list(map(tuple, result.collect())) == [(True, 1)] * len(
        make_edge_case_rows()
    )
    assert "Python" not in get_physical_plan(result)
    assert create_df(spark, []).select(extract_anchors("text")).collect() == []
