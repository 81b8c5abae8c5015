"""Line-level deduplication to remove boilerplate that appears in many documents.

Lines are counted by hash only. The hashes are sharded, and each shard holds a minimal perfect hash
function, a fingerprint array and a count array, totalling under 13 bytes per line. Documents then
probe these arrays, so their lines never need to be joined, shuffled or re-sorted.
"""

import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from flintmill.llm.arrays import (
    BitVector,
    lengths_to_offsets,
    build_struct_lists,
    as_uint64,
)
from flintmill.llm.documents import (
    DOCUMENT_KEY,
    unique_column_name,
    text_bytes,
    with_struct_fields,
    explode_with_key,
    join_annotations,
)
from flintmill.llm.perfect_hash import PerfectHash
from flintmill.llm.tasks import broadcast, sliced_arrow_udf, per_text_udf, probe_shards
from flintmill.operators.joins import size_in_bytes
from flintmill.workspace import materialize_counted, materialize_with_metrics

_HASHES_SCHEMA = "array<struct<high: bigint, low: bigint>>"
_PROBES_SCHEMA = "array<struct<line: int, high: bigint, low: bigint>>"
_SHARD_SCHEMA = "shard int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary"
_CLEANED_SCHEMA = "struct<text: binary, n_lines: bigint, n_dropped: bigint>"
_MAX_COUNT = 2**32 - 1


def _line_keys(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_keys(keys_by_text: list[Iterable[bytes]]) -> np.ndarray:
    digests = b"".join(map(xxh3_128_digest, chain.from_iterable(keys_by_text)))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _hash_records(
    keys_by_text: list[Collection[bytes]], **fields: np.ndarray
) -> pa.ListArray:
    high, low = _hash_keys(keys_by_text).view(np.int64).T
    text_ids = np.repeat(
        np.arange(len(keys_by_text)), [len(keys) for keys in keys_by_text]
    )
    return build_struct_lists(
        text_ids, len(keys_by_text), {**fields, "high": high, "low": low}
    )


def _distinct_hashes(texts: pa.Array) -> pa.ListArray:
    """Return the hashes of the distinct non-empty line keys in each text."""
    return _hash_records([set(_line_keys(text)) - {b""} for text in texts.to_pylist()])


def _build_probes(texts: pa.Array) -> pa.ListArray:
    """Return the line number and hash of every non-blank line in each text."""
    keys_by_text = [_line_keys(text) for text in texts.to_pylist()]
    numbers = np.array(
        [n for keys in keys_by_text for n, key in enumerate(keys) if key], np.int32
    )
    return _hash_records(
        [list(filter(None, keys)) for keys in keys_by_text], line=numbers
    )


def _shard_id(n_shards: int) -> Column:
    return (F.shiftrightunsigned("high", 1) % n_shards).cast("int").alias("shard")


def _extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.stack([as_uint64(rows["high"]), as_uint64(rows["low"])], axis=1)


def _build_shard(rows: pa.Table) -> pa.Table:
    hashes = _extract_hashes(rows)
    perfect_hash = PerfectHash.of(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    counts = np.minimum(rows["count"].to_numpy(), _MAX_COUNT).astype("<u4")
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits.words.tobytes()],
            "fingerprints": [hashes[slot_order, 1].tobytes()],
            "counts": [counts[slot_order].tobytes()],
        }
    )


class _Shard:
    """An index shard deserialized for lookups."""

    def __init__(self, row: Mapping[str, object]):
        bits = BitVector(np.frombuffer(row["bits"], "<u8"))
        self._function = PerfectHash(row["level_sizes"], bits)
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(row["counts"], "<u4")

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the document frequency of each line hash, or 0 if it isn't in this shard."""
        slots = self._function.slots(hashes)
        return np.where(
            self._fingerprints[slots] == hashes[:, 1], self._counts[slots], 0
        )


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the lines that appear in at least `min_documents` documents.

    A line's key is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased.
    Empty keys aren't counted.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 1, shard_size: int = 1_000_000
    ) -> Self:
        """Build the index from `docs`. Every row counts as a document, including duplicates."""
        hashes = sliced_arrow_udf(_distinct_hashes, _HASHES_SCHEMA)(text_bytes())
        counts = docs.select(F.inline(hashes)).groupBy("high", "low").count()
        lines, n_lines = materialize_counted(
            counts.filter(F.col("count") >= min_documents)
        )
        n_shards = max(math.ceil(n_lines / shard_size), 1)
        sharded_lines = lines.select("*", _shard_id(n_shards))
        shard_rows = sharded_lines.groupBy("shard").applyInArrow(
            _build_shard, _SHARD_SCHEMA
        )
        shards, metrics = materialize_with_metrics(
            shard_rows, n_bytes=size_in_bytes(shard_rows)
        )
        return cls(shards, n_shards, metrics["n_bytes"], min_documents)


def _remove_lines(text: bytes, numbers: Iterable[int] | None) -> dict[str, object]:
    lines = text.split(b"\n")
    to_drop = set(() if numbers is None else numbers)
    cleaned_text = b"\n".join(
        line for number, line in enumerate(lines) if number not in to_drop
    )
    return {"text": cleaned_text, "n_lines": len(lines), "n_dropped": len(to_drop)}


def _probe_with_broadcast(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Remove common lines by broadcasting the whole index and probing it locally."""
    shards = {row["shard"]: _Shard(row) for row in index.shards.toArrow().to_pylist()}
    broadcast_shards = broadcast(docs.sparkSession, shards)
    n_shards = index.n_shards

    def clean_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        keys_by_text = [_line_keys(text) for text in texts]
        hashes = _hash_keys(keys_by_text)
        shard_ids = (hashes[:, 0] >> 1) % n_shards
        is_common = np.zeros(len(hashes), bool)
        for i, shard in broadcast_shards.value.items():
            is_common[shard_ids == i] = (
                shard.counts(hashes[shard_ids == i]) >= min_documents
            )
        masks = np.split(
            is_common, lengths_to_offsets([len(keys) for keys in keys_by_text])[1:-1]
        )
        return pa.array(list(map(_remove_lines, texts, map(np.flatnonzero, masks))))

    return with_struct_fields(
        docs, sliced_arrow_udf(clean_batch, _CLEANED_SCHEMA)(text_bytes())
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Remove common lines by shuffling hashes to their shards and joining line numbers back."""

    def find_common_lines(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        counts = _Shard(shard.to_pylist()[0]).counts(_extract_hashes(shard_probes))
        return shard_probes.select([*DOCUMENT_KEY, "line"]).filter(
            counts >= min_documents
        )

    lines = explode_with_key(
        docs, F.inline(sliced_arrow_udf(_build_probes, _PROBES_SCHEMA)(text_bytes()))
    )
    probes = lines.select("*", _shard_id(index.n_shards))
    schema = probes.select(*DOCUMENT_KEY, "line").schema.toNullable()
    hits = probe_shards(
        index.shards, probes, find_common_lines, schema, n_probes=F.lit(1)
    )
    annotations = hits.groupBy(*DOCUMENT_KEY).agg(F.collect_set("line").alias("note"))
    temp_col = unique_column_name(docs, "common_lines")
    cleaned = per_text_udf(_remove_lines, _CLEANED_SCHEMA)(text_bytes(), temp_col)
    return with_struct_fields(
        join_annotations(docs, annotations, temp_col), cleaned
    ).drop(temp_col)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents from each `text`.

    Adds `n_lines` (the original line count) and `n_dropped`. Lines are split on line feeds, and
    blank lines are always kept. A null or empty text counts as one blank line and becomes an empty
    string. A text with all its lines removed also becomes empty. Rows are never dropped, and empty
    input produces empty output.

    Lines are counted in `docs` unless an `index` is given, which may come from another corpus. An
    index whose measured size is at most `max_broadcast_bytes` is broadcast to avoid shuffling the
    documents. A larger index is probed with a shuffle, which gives the same result.
    """
    index = index or LineIndex.of(docs, min_documents)
    if min_documents < max(index.min_documents, 1):
        raise ValueError(
            f"the index knows nothing of lines in just {min_documents} documents"
        )
    probe = (
        _probe_with_broadcast
        if index.n_bytes <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    return probe(docs, index, min_documents).withColumn(
        "text", F.col("text").cast("string")
    )
