"""A minimal perfect hash function for 128-bit keys (Limasset et al., 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, i.e. the
number of set bits before it. This uses about 3.5 bits per key and does not store the keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from flintmill.llm.arrays import BitVector, splitmix64

_BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        splitmix64(splitmix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % size
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, each a row of two unsigned 64-bit integers, to slots 0 to n - 1."""

    level_sizes: Sequence[int]
    bits: BitVector

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build the hash function from one or more distinct keys."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels], BitVector.of(np.concatenate(levels))
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys also get a valid slot, so callers must verify matches."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_start + _hash_positions(keys[pending], level, size)
            is_hit = self.bits.is_set(positions)
            slots[pending[is_hit]] = self.bits.rank(positions[is_hit])
            pending = pending[~is_hit]
            level_start = level_start + size
        return slots
