"""Detect near-duplicates using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into equal-sized shards, regardless of
skew. A top-level index with one node per shard routes each fingerprint to the few shards that can
contain a neighbour. The rest of the index is built and searched per shard. The search is exact.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flintmill.graph.components import find_component_roots
from flintmill.llm.arrays import find_run_bounds, as_uint64
from flintmill.llm.documents import DOCUMENT_KEY, document_key, text_bytes
from flintmill.llm.gray_index import GRAY_SHIFTS, GrayIndex, gray_rank
from flintmill.llm.tasks import broadcast, per_text_udf, probe_shards
from flintmill.operators.joins import join_lookup, with_group_totals
from flintmill.workspace import materialize, store_table

_HASH_SEED = 42
# Set bits are counted in batches small enough not to overflow 16-bit counters.
_SHINGLE_BATCH_SIZE = 2**15
_PROBE_BATCH_SIZE = 2**14
_SIGN_BIT = -(2**63)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a document's full text, as a long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles. Text shorter than `shingle_words` words forms a
    single shingle. Null or blank text has fingerprint 0.
    """
    return per_text_udf(partial(_fingerprint, shingle_words=shingle_words), "bigint")(
        text_bytes()
    )


def _build_gray_shards(fingerprints_df: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per `shard` with its distinct `codes` and their bitwise AND (`all`) and OR (`any`)."""
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(fingerprints_df.count() / shard_size), parallelism)
    ranked_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .withColumn("rank", F.col("fingerprint"))
    )
    for shift in GRAY_SHIFTS:
        higher_bits = F.shiftrightunsigned("rank", shift)
        ranked_df = ranked_df.withColumn("rank", F.col("rank").bitwiseXOR(higher_bits))
    return materialize(
        ranked_df.repartitionByRange(n_shards, F.col("rank").bitwiseXOR(_SIGN_BIT))
        .select(F.spark_partition_id().alias("shard"), "fingerprint")
        .mapInArrow(
            _gather_shard, "shard int, all bigint, any bigint, codes array<bigint>"
        )
    )


def _gather_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        codes = as_uint64(table["fingerprint"])
        codes = codes[np.argsort(gray_rank(codes))].view(np.int64)
        summary = [
            [np.bitwise_and.reduce(codes)],
            [np.bitwise_or.reduce(codes)],
            [codes],
        ]
        yield pa.record_batch(
            [batches[0]["shard"][:1], *summary], ["shard", "all", "any", "codes"]
        )


def _route_probes(
    batches: Iterator[pa.RecordBatch], top: Broadcast, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Route each code to its own shard and to any later shards that may contain a neighbour."""
    shard_ids, index = top.value
    rows = chain.from_iterable(
        zip(batch["shard"].to_pylist(), batch["codes"]) for batch in batches
    )
    for shard, shard_codes in rows:
        for start in range(0, len(shard_codes), _PROBE_BATCH_SIZE):
            codes = shard_codes.values[start : start + _PROBE_BATCH_SIZE]
            start_leaves = np.full(len(codes), np.searchsorted(shard_ids, shard))
            matches = index.search(as_uint64(codes), max_distance, start_leaves)
            code_indices, leaf_indices = map(np.concatenate, zip(*matches))
            leaf_order = np.lexsort([code_indices, leaf_indices])
            run_starts, _ = find_run_bounds(leaf_indices[leaf_order])
            offsets = pa.array(np.append(run_starts, len(leaf_indices)), pa.int32())
            probes = pa.ListArray.from_arrays(
                offsets, codes.take(code_indices[leaf_order])
            )
            # Key each probe batch by its first code so batches can be distinguished and distributed.
            batch_keys = codes.take(code_indices[leaf_order[run_starts]])
            yield pa.record_batch(
                {
                    "shard": shard_ids[leaf_indices[leaf_order[run_starts]]],
                    "parcel": batch_keys,
                    "probes": probes,
                }
            )


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to one edge from each vertex to the smallest in its component."""
    vertices, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(vertices))
    while np.any(roots[endpoints[0]] != roots[endpoints[1]]):
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return np.stack([vertices, vertices[roots]])[:, vertices != vertices[roots]]


def _search_shard(shard: pa.Table, asked: pa.Table, max_distance: int) -> pa.Table:
    codes = as_uint64(shard["codes"][0].values)
    probes = as_uint64(pc.list_flatten(asked["probes"]))
    start_leaves = np.searchsorted(gray_rank(codes), gray_rank(probes), side="right")
    edges = np.empty((2, 0), np.int64)
    for match_batches in batched(
        GrayIndex(codes).search(probes, max_distance, start_leaves), 32
    ):
        probe_indices, leaf_indices = map(np.concatenate, zip(*match_batches))
        edges = _to_star_edges(
            np.hstack(
                [
                    edges,
                    np.stack([probes[probe_indices], codes[leaf_indices]]).view(
                        np.int64
                    ),
                ]
            )
        )
    return pa.table({"src": edges[0], "dst": edges[1]})


def hamming_links(
    fingerprints_df: DataFrame, max_distance: int = 2, shard_size: int = 1_000_000
) -> DataFrame:
    """Return edges that connect all `fingerprint` values within Hamming distance `max_distance`.

    Each task reduces its matching pairs to a forest, so a dense cluster yields about one edge per
    member. Only three values per shard are collected and broadcast.
    """
    shards_df = _build_gray_shards(fingerprints_df, shard_size)
    summary = shards_df.drop("codes").toArrow().sort_by("shard")
    common_ones = as_uint64(summary["all"])
    common_zeros = ~as_uint64(summary["any"])
    top_index = summary["shard"].to_numpy(), GrayIndex(
        common_ones, common_ones | common_zeros
    )
    route = partial(
        _route_probes,
        top=broadcast(shards_df.sparkSession, top_index),
        max_distance=max_distance,
    )
    shards_df = shards_df.select("shard", "codes")
    return probe_shards(
        shards_df,
        shards_df.mapInArrow(route, "shard int, parcel bigint, probes array<bigint>"),
        partial(_search_shard, max_distance=max_distance),
        "src bigint, dst bigint",
        n_probes=F.size("probes"),
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `fingerprint` and `group` (its component's root fingerprint)."""
    fingerprints_df = store_table(
        docs.select(*document_key(), simhash(shingle_words).alias("fingerprint"))
    )
    roots_df = find_component_roots(hamming_links(fingerprints_df, max_distance)).toDF(
        "fingerprint", "group"
    )
    joined_df = join_lookup(fingerprints_df, roots_df, ["fingerprint"])
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (see `simhash`), `component_id` and `component_size` per row.

    Fingerprints are connected if they differ in at most `max_distance` bits. Each connected
    component is identified by its smallest non-null `doc_id`. Null and blank texts share a
    component, as do duplicate rows. Empty input returns an empty DataFrame.
    """
    aggregations = {"component_id": F.min("doc_id"), "component_size": F.count("*")}
    members_df = with_group_totals(
        _group_by_fingerprint(docs, shingle_words, max_distance),
        ["group"],
        **aggregations,
    )
    return members_df.select("doc_id", "fingerprint", *aggregations)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, with `doc_id` equal to the component ID."""
    # A single plain key column lets the deduplication and the join share one shuffle.
    join_key = F.concat_ws(" ", *DOCUMENT_KEY)
    canonical_key = F.min_by(
        join_key, F.struct(F.isnull("doc_id"), *DOCUMENT_KEY)
    ).alias("key")
    canonical_keys_df = (
        _group_by_fingerprint(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(canonical_key)
    )
    keyed_df = docs.select(*document_key(), F.struct("*").alias("document"))
    deduplicated_df = keyed_df.select(join_key.alias("key"), "document").dropDuplicates(
        ["key"]
    )
    return deduplicated_df.join(canonical_keys_df, "key", "left_semi").select(
        "document.*"
    )
