"""A hierarchical index for searching 64-bit codes by Hamming distance (Tang and others, 2015).

Codes that are close in Gray order share many bits. In a tree over the sorted codes, each node
stores the bits common to its subtree that its ancestors don't already cover. A search accumulates
the distance as it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
# Decoding a Gray code XORs each bit with all higher bits; these shifts compute that prefix XOR.
GRAY_SHIFTS = (1, 2, 4, 8, 16, 32)

_FAN_OUT = 4
# Maximum number of (query, node) pairs evaluated in one search step.
_MAX_FRONTIER = 2**15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray sequence."""
    for shift in GRAY_SHIFTS:
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A tree over bit patterns in Gray order. Only the bits set in a leaf's mask are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), ALL_BITS) if masks is None else masks
        self.levels = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            shared_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            shared_mask = shared_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            self.levels.append(
                (patterns, masks & ~np.repeat(shared_mask, _FAN_OUT)[: len(masks)])
            )
            patterns, masks = shared_ones, shared_mask
        self.levels.append((patterns, masks))

    def search(
        self, queries: np.ndarray, max_distance: int, first_leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and leaf indexes for the pairs within `max_distance`.

        Each query skips the leaves before its entry in `first_leaves`, so a self-join can find
        each pair in one direction only.
        """
        zeros = np.zeros(len(queries), np.int64)
        stack = [
            (len(self.levels) - 1, np.arange(len(queries)), zeros, zeros.astype("u1"))
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER:
                stack.append((level, *(values[_MAX_FRONTIER:] for values in frontier)))
            query, node, distance = (values[:_MAX_FRONTIER] for values in frontier)
            patterns, masks = (
                values.take(node, mode="clip") for values in self.levels[level]
            )
            distance = distance + np.bitwise_count(
                (queries.take(query) ^ patterns) & masks
            )
            active = np.flatnonzero(
                (distance <= max_distance)
                & (node < len(self.levels[level][0]))
                & ((node + 1) * _FAN_OUT**level > first_leaves.take(query))
            )
            if len(active) == 0:
                continue
            query, node, distance = (
                query.take(active),
                node.take(active),
                distance.take(active),
            )
            if level == 0:
                yield query, node
            else:
                children = (node[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
                query = np.repeat(query, _FAN_OUT)
                distance = np.repeat(distance, _FAN_OUT)
                stack.append((level - 1, query, children, distance))
