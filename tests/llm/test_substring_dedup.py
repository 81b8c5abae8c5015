"""Tests for the FM-index and substring deduplication against brute-force n-gram counts."""

import pickle
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flintmill.llm.fm_index import SEPARATOR, FMIndex
from flintmill.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import (
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=5)


def reference_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    ngrams_by_doc = [
        list(zip(*(words[n:] for n in range(window)))) for _, words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, words), ngrams in zip(tokenized, ngrams_by_doc):
        removed_positions = {
            n + i
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        deduped_text = b" ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        yield doc_id, deduped_text.decode(), len(words), len(removed_positions)


def make_corpus(window):
    """Build rows with roughly window-length passages, near-duplicates, repeats and one hot passage."""
    rng = random.Random(window)
    base_words, hot_passage, texts = (
        generate_words(rng, 1_500),
        generate_words(rng, window + 5),
        [],
    )
    for length in [window - 1, window, window + 1] * 5:
        passage = generate_words(rng, length)
        texts += [passage + generate_words(rng, 9), generate_words(rng, 9) + passage]
    texts += [
        [word if rng.random() < 0.97 else "edit" for word in base_words]
        for _ in range(3)
    ]
    texts += [
        generate_words(rng, 20) + hot_passage + generate_words(rng, 20)
        for _ in range(90)
    ]
    texts += [["x"] * window, ["y"] * (window + 1), ["a", "b", "c"] * 700]
    texts += [generate_words(rng, 40) * 2]
    texts += [
        generate_words(rng, 600, vocabulary=2),
        [word.upper() for word in hot_passage],
    ]
    return make_edge_case_rows() + [
        (n, rng.choice(" \n\t").join(words)) for n, words in enumerate(texts)
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(SEQUENCES, SEQUENCES, st.integers(1, 9), st.integers(1, 3))
def test_matching_statistics_match_brute_force(
    indexed, queries, depth, min_occurrences
):
    indexed = [*indexed, [1, 2, 3]]
    counts = Counter(
        tuple(sequence[start:end])
        for sequence in indexed
        for start in range(len(sequence))
        for end in range(start + 1, len(sequence) + 1)
    )
    expected = [
        sum(counts[tuple(query[start:end])] >= min_occurrences for end in ends[:depth])
        for query in queries
        for start in range(len(query) + 1)
        for ends in [range(start + 1, len(query) + 1)]
    ]
    text, query_text = (
        np.array(
            [symbol for sequence in sequences for symbol in (*sequence, SEPARATOR)]
        )
        for sequences in (indexed, queries)
    )
    assert (
        FMIndex(text, depth).matching_statistics(query_text, min_occurrences).tolist()
        == expected
    )


def test_serialized_index_is_smaller_than_raw_word_ids():
    text = np.append(np.random.default_rng(0).integers(1, 5_000, 100_000), SEPARATOR)
    assert len(pickle.dumps(FMIndex(text, 35))) < text.astype(np.int32).nbytes


@pytest.mark.parametrize(
    ("window", "shard_words"),
    [(35, 10**6), (35, 3_000), (35, 60), (4, 500)],
    ids=["roomy", "some anchors crowded", "all anchors crowded", "short window"],
)
def test_dedup_matches_brute_force(spark, window, shard_words):
    docs = with_conflicting_columns(create_df(spark, make_corpus(window)))
    result = drop_repeated_passages(docs, window, shard_words)
    assert result.columns == [*docs.columns, "n_removed", "removed"]
    actual_df = result.filter("routes = 'own'").select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert_same_rows(actual_df, reference_substring_dedup(make_corpus(window), window))


def test_overlapping_intervals_are_merged(spark):
    rows = [(1, "a b c d e f g"), (2, "b c d x c d e"), (3, "a b  z\n")]
    expected = [
        (1, "a f g", 7, 4, [(1, 5)]),
        (2, "x", 7, 6, [(0, 3), (4, 7)]),
        (3, "a b z", 3, 0, []),
    ]
    assert_same_rows(drop_repeated_passages(create_df(spark, rows), window=3), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(create_df(spark, [])).collect() == []
