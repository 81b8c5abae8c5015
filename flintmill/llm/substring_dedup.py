"""Remove passages that occur more than once in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content:

1. Each window of words gets an anchor, and identical windows get the same one. Only anchors are
   counted. A window whose anchor occurs once in the corpus is unique and is skipped.
2. Each remaining anchor is assigned to a shard, which receives all its windows as text spans.
3. Each shard indexes its spans and queries the index with them. It emits an interval wherever
   the matching statistics reach the window length.

An anchor with too many windows for one shard is skewed. Its windows are counted by their own
128-bit hashes instead, which distributes the work across all tasks and finds the same duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from flintmill.functions.numbers import floor_divide, null_to_zero
from flintmill.llm.arrays import lengths_to_offsets, build_struct_lists, find_run_bounds
from flintmill.llm.documents import (
    DOCUMENT_KEY,
    unique_column_name,
    text_bytes,
    with_struct_fields,
    explode_with_key,
    join_annotations,
)
from flintmill.llm.fm_index import SEPARATOR, FMIndex
from flintmill.llm.minimizers import SECTION_WINDOWS, SEGMENTS_SCHEMA, segments
from flintmill.llm.tasks import repartition_round_robin, sliced_arrow_udf, per_text_udf
from flintmill.session import HOT_KEY_MIN_ROWS, shuffle_partitions
from flintmill.workspace import delete_stored_table, store_table

_SKEWED_SHARD = -1
# Anchors covering at most this many windows' worth of words are sharded by the first document
# that contains them.
_RARE_WINDOWS = 64
_SECTION_BITS = 22
_SPANS_SCHEMA = "array<struct<shard: int, first: int, words: binary>>"
_WINDOW_HASHES_SCHEMA = "array<struct<high: bigint, low: bigint, start: int>>"
_CLEANED_SCHEMA = """struct<
    text: binary, n_words: bigint, n_removed: bigint,
    removed: array<struct<start: int, end: int>>>"""


def _route_segments(
    docs: DataFrame, window: int, shard_words: int
) -> tuple[DataFrame, bool]:
    """Assign a `shard` to each segment that may be duplicated.

    Returns each document's segments in a `note` column, and whether any of them has a skewed anchor.
    """
    spark = docs.sparkSession
    segments_udf = sliced_arrow_udf(
        partial(segments, window=window, anchor_words=math.ceil(window / 3)),
        SEGMENTS_SCHEMA,
    )
    segments_df = store_table(
        explode_with_key(docs, F.inline(segments_udf(text_bytes())))
    )

    doc_prefix = F.shiftleft(F.xxhash64(*DOCUMENT_KEY), _SECTION_BITS)
    section_id = doc_prefix + floor_divide(F.col("first"), SECTION_WINDOWS)
    anchor_stats_df = segments_df.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("n_places"),
        F.sum(F.col("last") - F.col("first") + window).alias("n_words"),
        F.min(section_id).alias("home"),
    )
    repeated_anchors_df = store_table(
        anchor_stats_df.filter(F.col("n_places") > 1).drop("n_places")
    )

    total_words, max_words = repeated_anchors_df.agg(
        null_to_zero(F.sum("n_words")), null_to_zero(F.max("n_words"))
    ).first()
    capacity = min(
        shard_words,
        max(total_words / shuffle_partitions(spark), HOT_KEY_MIN_ROWS.get(spark)),
    )
    # The rare anchors of a shared passage have the same `home`, so it isn't split across shards.
    is_rare = F.col("n_words") <= _RARE_WINDOWS * window
    shard_key = F.when(is_rare, F.col("home")).otherwise(F.col("anchor"))
    shard = F.pmod(
        F.xxhash64(shard_key), F.lit(max(math.ceil(total_words / capacity), 1))
    ).cast("int")
    shard = F.when(F.col("n_words") > capacity, _SKEWED_SHARD).otherwise(shard)

    routed_df = segments_df.join(
        repeated_anchors_df.select("anchor", shard.alias("shard")), "anchor"
    )
    sorted_routes = F.sort_array(
        F.collect_set(F.struct("first", "last", "shard"))
    ).alias("note")
    routes_df = store_table(
        routed_df.groupBy(*DOCUMENT_KEY).agg(sorted_routes), superseding=segments_df
    )
    delete_stored_table(repeated_anchors_df)
    return routes_df, max_words > capacity


def _extract_spans(texts: pa.Array, routes: pa.ListArray, window: int) -> pa.ListArray:
    """Merge adjacent segments routed to the same shard and return the resulting word spans per text."""
    text_indices = np.repeat(
        np.arange(len(routes)), pc.list_value_length(routes).to_numpy()
    )
    first, last, shard = (field.to_numpy() for field in routes.flatten().flatten())
    windows_skipped = first - lengths_to_offsets(last - first + 1)[:-1]
    run_starts, run_ends = find_run_bounds(
        text_indices, shard, first // SECTION_WINDOWS, windows_skipped
    )
    words = [text.split() for text in texts.to_pylist()]
    ranges = zip(
        text_indices[run_starts].tolist(),
        first[run_starts].tolist(),
        (last[run_ends] + window).tolist(),
    )
    spans = pa.array(
        [b" ".join(words[i][start:end]) for i, start, end in ranges], pa.binary()
    )
    fields = {"shard": shard[run_starts], "first": first[run_starts], "words": spans}
    return build_struct_lists(text_indices[run_starts], len(texts), fields)


def _search_shard(spans: pa.Table, window: int) -> pa.Table:
    """Return the intervals of `spans` covered by windows that occur at least twice in the shard."""
    encoded_spans = (
        spans["words"].combine_chunks().cast(pa.large_binary()).dictionary_encode()
    )
    # Indexing at most two copies of a span is enough to detect a duplicate.
    duplicate_spans = encoded_spans.dictionary.filter(
        np.bincount(encoded_spans.indices) > 1
    )
    span_words = pc.split_pattern(
        pa.concat_arrays([encoded_spans.dictionary, duplicate_spans]), " "
    )
    word_ids = span_words.flatten().dictionary_encode().indices.to_numpy() + 1
    text = np.insert(word_ids, span_words.offsets.to_numpy()[1:], SEPARATOR)
    offsets = (span_words.offsets.to_numpy() + np.arange(len(span_words) + 1))[
        : len(encoded_spans.dictionary) + 1
    ]

    match_lengths = FMIndex(text, window).matching_statistics(
        text[: offsets[-1]], min_occurrences=2
    )
    hits = np.flatnonzero(match_lengths >= window)
    first, last = (
        hits[bound] for bound in find_run_bounds(hits - np.arange(len(hits)))
    )
    span_indices = np.searchsorted(offsets, first, side="right") - 1
    relative_bounds = {
        "start": first - offsets[span_indices],
        "end": last + window - offsets[span_indices],
    }
    intervals = build_struct_lists(
        span_indices, len(encoded_spans.dictionary), relative_bounds
    ).take(encoded_spans.indices)

    parent_spans = spans.drop_columns("words").take(pc.list_parent_indices(intervals))
    doc_bounds = (
        pc.add(bound, parent_spans["first"]).cast("int32")
        for bound in intervals.flatten().flatten()
    )
    return pa.table(
        [*parent_spans.select(DOCUMENT_KEY).columns, *doc_bounds],
        [*DOCUMENT_KEY, *relative_bounds],
    )


def _window_hashes(texts: pa.Array, routes: pa.ListArray, window: int) -> pa.ListArray:
    """Return the hash and `start` of every window in each text's routed segments."""

    def hash_windows(span: bytes) -> Iterator[bytes]:
        offsets = lengths_to_offsets([len(word) + 1 for word in span.split()]).tolist()
        return (
            xxh3_128_digest(span[start : end - 1])
            for start, end in zip(offsets, offsets[window:])
        )

    spans_by_text = _extract_spans(texts, routes, window)
    _, span_starts, spans = spans_by_text.flatten().flatten()
    span_digests = [b"".join(hash_windows(span)) for span in spans.to_pylist()]
    high, low = np.frombuffer(b"".join(span_digests), "<i8").reshape(-1, 2).T
    n_windows = np.array([len(digests) // 16 for digests in span_digests], np.int64)
    window_starts = np.arange(len(high)) + np.repeat(
        span_starts - lengths_to_offsets(n_windows)[:-1], n_windows
    )
    text_indices = np.repeat(
        pc.list_parent_indices(spans_by_text).to_numpy(), n_windows
    )
    return build_struct_lists(
        text_indices, len(texts), {"high": high, "low": low, "start": window_starts}
    )


def _find_repeated_windows(windows_df: DataFrame, window: int) -> DataFrame:
    """Return the intervals of windows whose hash occurs more than once, salting to spread hot keys."""
    n_salts = shuffle_partitions(windows_df.sparkSession)
    salted_df = windows_df.withColumn(
        "salt", F.pmod(F.hash(*DOCUMENT_KEY, "start"), F.lit(n_salts))
    )
    join_keys = ["high", "low", "salt"]
    total_count = F.sum("count").over(Window.partitionBy("high", "low"))
    counts_df = salted_df.groupBy(*join_keys).count().withColumn("count", total_count)
    repeated_df = salted_df.join(
        counts_df.filter(F.col("count") > 1), join_keys, "left_semi"
    )
    return repeated_df.select(
        *DOCUMENT_KEY, "start", (F.col("start") + window).alias("end")
    )


def find_repeated_intervals(
    docs: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return duplicated intervals as `DOCUMENT_KEY` plus `start` and exclusive `end` word offsets."""
    routes_df, has_skew = _route_segments(docs, window, shard_words)
    routed_df = join_annotations(
        docs.select("doc_id", "text"), routes_df, "routes", "inner"
    )

    def apply_to_routes(func: partial, return_type: str, skewed: bool) -> DataFrame:
        def is_selected(route: Column) -> Column:
            return (route["shard"] == _SKEWED_SHARD) == skewed

        records = sliced_arrow_udf(func, return_type)(
            text_bytes(), F.filter("routes", is_selected)
        )
        return explode_with_key(
            routed_df.filter(F.exists("routes", is_selected)), F.inline(records)
        )

    spans_df = apply_to_routes(
        partial(_extract_spans, window=window), _SPANS_SCHEMA, skewed=False
    )
    interval_fields = StructType.fromDDL("start int, end int")
    schema = StructType(
        [*spans_df.select(*DOCUMENT_KEY).schema.toNullable(), *interval_fields]
    )
    shards = repartition_round_robin(spans_df, "shard").groupBy("shard")
    intervals_df = shards.applyInArrow(
        lambda spans: _search_shard(spans, window), schema
    )
    if not has_skew:
        return intervals_df
    windows_df = apply_to_routes(
        partial(_window_hashes, window=window), _WINDOW_HASHES_SCHEMA, skewed=True
    )
    return intervals_df.union(_find_repeated_windows(windows_df, window))


def _remove_intervals(text: bytes, intervals: list[dict] | None) -> tuple:
    words = text.split()
    remaining_words = []
    merged_intervals = []
    position = 0
    for interval in intervals or ():
        if not merged_intervals or interval["start"] > position:
            remaining_words += words[position : interval["start"]]
            merged_intervals.append(interval)
        position = merged_intervals[-1]["end"] = max(position, interval["end"])
    remaining_words += words[position:]
    return (
        b" ".join(remaining_words),
        len(words),
        len(words) - len(remaining_words),
        merged_intervals,
    )


def drop_repeated_passages(
    docs: DataFrame, window: int = 35, shard_words: int = 1_500_000
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Repeats within a document or in duplicate rows also count. All occurrences are removed,
    including the first. Words are split on ASCII whitespace and compared without normalization.

    `text` is replaced by the remaining words joined with single spaces, so null text becomes empty.
    Adds `n_words` (the original word count), `n_removed`, and `removed` (intervals of `start` and
    exclusive `end` word offsets). Texts shorter than the window keep all their words. No rows are
    dropped, and empty input returns an empty DataFrame. `shard_words` controls the index size per
    task and doesn't affect the result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    sorted_intervals = F.sort_array(F.collect_set(F.struct("start", "end"))).alias(
        "note"
    )
    annotations_df = (
        find_repeated_intervals(docs, window, shard_words)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_intervals)
    )
    intervals_col = unique_column_name(docs, "intervals")
    cleaned = per_text_udf(_remove_intervals, _CLEANED_SCHEMA)(
        text_bytes(), intervals_col
    )
    result_df = with_struct_fields(
        join_annotations(docs, annotations_df, intervals_col), cleaned
    ).drop(intervals_col)
    return result_df.withColumn("text", F.col("text").cast("string"))
