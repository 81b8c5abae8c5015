"""Test line deduplication against a Python reference, with and without a broadcast index."""

import random
from collections import Counter

import numpy as np
import pytest

from flintmill.llm.line_dedup import LineIndex, drop_common_lines
from flintmill.llm.perfect_hash import PerfectHash
from tests.llm.corpora import create_df, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

WITH_AND_WITHOUT_BROADCAST = pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, -1], ids=["local", "remote"]
)


def reference_line_dedup(rows, min_documents):
    def normalize(line: str) -> bytes:
        return line.strip(" \t\n\v\f\r").encode().lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_freq = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def make_corpus():
    rng = random.Random(6)
    templates = ["line {}", " LINE {}\r", "é {}", "É {}", "", " "]
    pages = [
        (
            i,
            "\n".join(
                [
                    "Menu",
                    *(
                        rng.choice(templates).format(rng.randrange(99))
                        for _ in range(9)
                    ),
                ]
            ),
        )
        for i in range(150)
    ]
    return [*make_edge_case_rows(), *pages, (150, "only here\n" * 20), (151, "menu")]


@pytest.mark.parametrize("n_keys", [1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[:100, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert perfect_hash.slots(keys + np.uint64(1)).max() < n_keys
    assert perfect_hash.bits.words.nbytes * 8 <= 3.5 * n_keys + 64


@WITH_AND_WITHOUT_BROADCAST
def test_line_dedup_matches_reference(spark, as_if_large, max_broadcast_bytes):
    docs = with_conflicting_columns(create_df(spark, make_corpus()))
    index = LineIndex.of(docs, min_documents=2, shard_size=100)
    assert index.n_shards > 1
    result = drop_common_lines(docs, 4, index, max_broadcast_bytes)
    assert result.columns == [*docs.columns, "n_dropped"]
    actual = result.filter("text_hash = 'own'").select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert_same_rows(actual, reference_line_dedup(make_corpus(), 4))


def test_documents_are_not_shuffled_for_a_small_index(spark):
    rows = [(i, "a\nb" if i else "a\nc") for i in range(10)]
    result = drop_common_lines(create_df(spark, rows))
    assert_same_rows(result, [(i, "b" if i else "c", 2, 1) for i in range(10)])
    assert "Exchange" not in get_physical_plan(result)


def test_rejects_threshold_below_index_minimum(spark):
    docs = create_df(spark, [(1, "a")])
    with pytest.raises(ValueError, match="knows nothing"):
        drop_common_lines(docs, 2, LineIndex.of(docs, min_documents=3))


@WITH_AND_WITHOUT_BROADCAST
@pytest.mark.parametrize("rows", [[], [(1, "a\nb")]], ids=["no rows", "no common line"])
def test_empty_index_drops_no_lines(spark, rows, max_broadcast_bytes):
    result = drop_common_lines(
        create_df(spark, rows), max_broadcast_bytes=max_broadcast_bytes
    )
    assert_same_rows(result, reference_line_dedup(rows, 10))
