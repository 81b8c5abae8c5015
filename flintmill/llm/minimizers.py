"""Minimizer-based segmentation for co-locating identical word windows (Roberts and others, 2004).

A window's anchor (its minimizer) is the smallest hash among its word n-grams. Identical windows
share an anchor, and adjacent windows usually do too, so a text splits into a small number of
segments with one anchor each.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from flintmill.llm.arrays import (
    lengths_to_offsets,
    build_struct_lists,
    find_run_bounds,
    splitmix64,
)

SEGMENTS_SCHEMA = (
    "array<struct<anchor: bigint, first: int, last: int, recurs: boolean>>"
)
# Segments split at multiples of this many windows, bounding their size in long, repetitive texts.
SECTION_WINDOWS = 512

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def segments(texts: pa.Array, window: int, anchor_words: int) -> pa.ListArray:
    """Split each text into segments of consecutive windows that share an `anchor`.

    Each window belongs to exactly one segment. `first` and `last` are the start positions of the
    segment's first and last windows. `recurs` is true if the anchor n-gram occurs at multiple
    positions in the segment, in which case the segment may contain duplicate windows.
    """
    words_by_text = [text.split() for text in texts.to_pylist()]
    offsets = lengths_to_offsets([len(words) for words in words_by_text])
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain(*words_by_text, [b""] * window)), np.uint64
    )
    ngram_hashes = np.zeros(len(hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        ngram_hashes = (
            ngram_hashes * _MULTIPLIER + hashes[shift : shift + len(ngram_hashes)]
        )
    ngram_hashes = splitmix64(ngram_hashes)
    # Pack the position into the low bits to break ties leftmost and to locate the minimum.
    packed = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(packed, window - anchor_words + 1)

    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), n_windows)
    starts = np.arange(len(text_ids)) - lengths_to_offsets(n_windows)[text_ids]
    anchor_positions = (minimizers[offsets[text_ids] + starts] & _POSITION_MASK).view(
        np.int64
    )
    anchors = ngram_hashes[anchor_positions].view(np.int64)
    first, last = find_run_bounds(text_ids, anchors, starts // SECTION_WINDOWS)
    fields = {
        "anchor": anchors[first],
        "first": starts[first],
        "last": starts[last],
        "recurs": anchor_positions[first] != anchor_positions[last],
    }
    return build_struct_lists(text_ids[first], len(texts), fields)
