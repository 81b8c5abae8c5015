"""An FM-index over word ID sequences, with matching statistics computed by backward search.

The index uses about four bytes per word because it stores neither the text nor its suffix array.
The Burrows-Wheeler transform is held in a bit-packed wavelet tree, laid out level by level as a
wavelet matrix. When a match can't be extended, it is shortened using the longest common prefix
(LCP) array (Ohlebusch, Gog and Kügel, 2010).
"""

import numpy as np

from flintmill.llm.arrays import BitVector

# Terminates every sequence. Word IDs start at 1.
SEPARATOR = 0

_BLOCK = 32


class WaveletTree:
    """A wavelet matrix: stably sorts symbols by one bit per level and stores only those bits."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = (symbols >> level) & 1 == 1
            zeros = symbols[~is_one]
            self._levels.append((BitVector.of(is_one), len(zeros)))
            symbols = np.concatenate([zeros, symbols[is_one]])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the rank at each position."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            n_ones = bits.rank(positions)
            positions = np.where(
                symbols & (1 << level), n_zeros + n_ones, positions - n_ones
            )
        return positions


def _build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array capped at `depth`.

    Each separator is treated as a distinct symbol, so no common prefix spans two sequences.
    """
    is_separator = text == SEPARATOR
    n_separators = np.cumsum(is_separator)
    keys = np.where(is_separator, n_separators, n_separators[-1] + text)
    suffix_array = np.arange(len(text), dtype=np.int32)
    rank = np.empty(len(text), np.int32)
    tied = suffix_array.copy()
    span = 1
    ranks_by_span = {}
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied][sort_order]
        keys = keys[sort_order]
        suffix_array[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1])
        if span <= depth:
            ranks_by_span[span] = rank.copy()
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied, suffixes = tied[is_tied], suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + span]
        span *= 2

    lcp = np.zeros(len(text) - 1, np.int32)
    for span, rank in reversed(ranks_by_span.items()):
        lcp[rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]] += span
    return suffix_array, np.minimum(lcp, depth)


class _RangeMinTree:
    """A tree of block minima over small integers. The first and last values must be 0."""

    def __init__(self, values: np.ndarray):
        self._blocks = np.pad(values, (0, -len(values) % _BLOCK)).reshape(-1, _BLOCK)
        self._minima = (
            _RangeMinTree(self._blocks.min(axis=1)) if len(self._blocks) > 1 else None
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        return self._blocks.take(indexes)

    def nearest_below(
        self, limits: np.ndarray, starts: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the first index past each start in direction `step` with a value below its limit."""
        block, start_offset = np.divmod(starts, _BLOCK)
        offsets = np.arange(_BLOCK)[::step]
        is_below = self._blocks[block, ::step] < limits[:, None]
        is_below &= offsets * step > start_offset[:, None] * step
        if len(misses := np.flatnonzero(~is_below.any(axis=1))):
            block[misses] = self._minima.nearest_below(
                limits[misses], block[misses], step
            )
            is_below[misses] = (
                self._blocks[block[misses], ::step] < limits[misses, None]
            )
        return block * _BLOCK + offsets[is_below.argmax(axis=1)]


class FMIndex:
    """An index of `SEPARATOR`-terminated sequences for matches of up to `depth` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        suffix_array, lcp = _build_suffix_array(text, depth)
        self._size, self._depth = len(text), depth
        self._transform = WaveletTree(text[suffix_array - 1])
        # The LCP length at each boundary between adjacent sorted suffixes.
        self._shared = _RangeMinTree(np.pad(lcp, 1).astype(np.min_scalar_type(depth)))

    def _shortened(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix range, and that interval's LCP length."""
        lengths = self._shared.at(ranges).max(axis=0)
        limits = np.maximum(lengths, 1)
        start = self._shared.nearest_below(limits, ranges[0] + 1, -1)
        end = self._shared.nearest_below(limits, ranges[1] - 1, 1)
        return np.where(lengths > 0, [start, end], [[0], [self._size]]), lengths

    def matching_statistics(
        self, queries: np.ndarray, min_occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        A match must occur at least `min_occurrences` times in the index. `queries` has the same
        format as the indexed text. All sequences are scanned together, from last symbol to first.
        Lengths are capped at the index depth.
        """
        lengths = np.zeros(len(queries), np.int32)
        position = np.flatnonzero(queries == SEPARATOR) - 1
        match_length = np.zeros(len(position), np.int32)
        ranges = np.repeat(
            np.array([[0], [self._size]], np.int32), len(position), axis=1
        )
        while len(active := np.flatnonzero(queries[position])):
            position = position[active]
            match_length = match_length[active]
            ranges = ranges.take(active, axis=1)
            extended_ranges = self._transform.sorted_position(queries[position], ranges)
            failed = extended_ranges[1] - extended_ranges[0] < min_occurrences
            should_advance = ~failed | (match_length == 0)
            ranges, failed_ranges = extended_ranges, ranges[:, failed]
            match_length += 1
            if failed.any():
                ranges[:, failed], match_length[failed] = self._shortened(failed_ranges)
            lengths[position] = match_length
            position = position - should_advance
        return np.minimum(lengths, self._depth)
