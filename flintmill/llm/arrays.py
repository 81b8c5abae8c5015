"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Mapping
from typing import Self

import numpy as np
import pyarrow as pa

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive positions with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - 1


def as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret Spark's signed longs as unsigned 64-bit integers."""
    return values.to_numpy().view(np.uint64)


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, fields: Mapping[str, object]
) -> pa.ListArray:
    """Build one list of structs per row from flat `fields` and their ascending `row_indices`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)

    @classmethod
    def of(cls, flags: np.ndarray) -> Self:
        padded = np.zeros((len(flags) // 64 + 1) * 64, bool)
        padded[: len(flags)] = flags
        return cls(np.packbits(padded, bitorder="little").view("<u8"))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self.words.take(word_indices) & _LOW_BITS.take(positions & 63)
        )
        return self._ones_before.take(word_indices) + rank_in_word

    def is_set(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words.take(positions >> 6) >> (positions & 63).astype(np.uint64)
        ) & 1 == 1
