"""Tests for SimHash clustering against a brute-force pairwise reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flintmill.llm.gray_index import GrayIndex, gray_rank
from flintmill.llm.simhash import drop_near_duplicates, hamming_links, near_duplicates
from tests.llm.corpora import (
    get_formatted_plan,
    create_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in bits)


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def reference_clusters(codes, max_distance: int = 2) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(codes, edges)


def generate_clustered_fingerprints(n: int) -> np.ndarray:
    """Generate fingerprints by random walks (1-3 bit flips per step) across all shard boundaries."""
    rng, codes = random.Random(3), [0, 2**64 - 1]
    while len(codes) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        codes.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(codes[-5:]) ^ flip_mask
        )
    return np.unique(np.array(codes, np.uint64))


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_gray_index_search_matches_brute_force(max_distance):
    codes = generate_clustered_fingerprints(3_000)
    codes = codes[np.argsort(gray_rank(codes))]
    batches = GrayIndex(codes).search(codes, max_distance, np.arange(len(codes)))
    actual_pairs = sorted(pair for batch in batches for pair in zip(*batch))
    is_near = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    assert actual_pairs == list(zip(*np.nonzero(np.triu(is_near))))


def test_sharded_search_preserves_connected_components(spark, as_if_large):
    codes = generate_clustered_fingerprints(1_200).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, [(code,) for code in codes + codes[:1] * 600], "fingerprint long"
    )
    assert find_connected_components(
        codes, hamming_links(fingerprints_df, shard_size=70).collect()
    ) == reference_clusters(codes)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    words = generate_words(rng, 400)
    rows = make_edge_case_rows()
    for doc_id in range(60):
        words[rng.randrange(len(words))] = "Edited"
        rows.append((doc_id, " ".join(words)))
    return [(doc_id, text, reference_simhash(text)) for doc_id, text in rows]


def expected_rows(corpus):
    clusters = reference_clusters({code for *_, code in corpus})
    for doc_id, _, code in corpus:
        ids = [
            member_id
            for member_id, _, other_code in corpus
            if other_code in clusters[code]
        ]
        min_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield doc_id, (code + 2**63) % 2**64 - 2**63, min_id, len(ids)


def test_clusters_match_brute_force(spark, corpus):
    docs = with_conflicting_columns(create_df(spark, [row[:2] for row in corpus]))
    assert_same_rows(near_duplicates(docs), expected_rows(corpus))


def test_dedup_keeps_one_row_per_cluster_with_single_shuffle(
    spark, as_if_large, corpus
):
    docs = with_conflicting_columns(create_df(spark, [row[:2] for row in corpus]))
    clusters = reference_clusters({code for *_, code in corpus})
    min_ids = {
        clusters[code % 2**64]: min_id for _, code, min_id, _ in expected_rows(corpus)
    }
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*(document|first)#", get_formatted_plan(deduped_df)
            )
        )
        == 1
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in min_ids.values()]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(create_df(spark, [])).collect() == []
