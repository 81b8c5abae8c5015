"""Column expressions for document fingerprints based on closed syncmers (Edgar, 2021).

A k-mer (k consecutive words) is a closed syncmer if its first or last s-mer has the minimum hash
among its s-mers. This depends only on those k words, so a passage gets the same anchors at any
position, and an edit affects only the anchors it overlaps. Consecutive anchors start at most
k - s words apart, so every shared passage of 2k - s - 1 words contains at least one.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, as_column, let, record
from flintmill.llm.documents import null_to_empty

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"
_HASH_BITS = 40


def _anchor(word_hashes: Column, start: Column) -> Column:
    return record(
        hash=F.shiftrightunsigned(F.xxhash64(word_hashes), 64 - _HASH_BITS), start=start
    )


def extract_anchors(text: ColumnOrName, k: int = 5, s: int = 1) -> Column:
    """Return the full text's closed syncmers in order, as structs of `hash` and `start` word offset.

    Text too short to contain a syncmer, including null or empty text, is hashed as a single anchor.
    """
    if not 1 <= s < k:
        raise ValueError(
            f"s must be at least 1 and less than k, but s is {s} and k is {k}"
        )

    def find_syncmers(word_hashes: Column) -> Column:
        def window_starts(length: int) -> Column:
            return F.sequence(F.lit(0), F.size(word_hashes) - length)

        def find_closed_starts(smer_hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                hashes = [F.get(smer_hashes, start + i) for i in range(k - s + 1)]
                return F.least(hashes[0], hashes[-1]) == F.least(*hashes)

            return F.filter(window_starts(k), is_closed)

        smer_hashes = F.transform(
            window_starts(s),
            lambda start: F.xxhash64(F.slice(word_hashes, start + 1, s)),
        )
        anchor_starts = let(word_hashes if s == 1 else smer_hashes, find_closed_starts)
        anchors = F.transform(
            anchor_starts,
            lambda start: _anchor(F.slice(word_hashes, start + 1, k), start),
        )
        fallback = F.array(_anchor(word_hashes, F.lit(0)))
        return let(
            F.when(F.size(word_hashes) >= k, anchors),
            lambda candidates: F.when(F.size(candidates) > 0, candidates).otherwise(
                fallback
            ),
        )

    words = F.regexp_extract_all(null_to_empty(text), F.lit(_WORD_PATTERN), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), find_syncmers)


def to_fingerprint(anchors: ColumnOrName) -> Column:
    """Serialize anchors as space-separated `start:hash` pairs, with the hash in hexadecimal."""
    serialized = F.transform(
        anchors,
        lambda anchor: F.concat_ws(
            ":", anchor["start"].cast("string"), F.hex(anchor["hash"])
        ),
    )
    return F.concat_ws(" ", serialized)


def from_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Parse a string produced by `to_fingerprint` back into anchors."""

    def parse(anchor: Column) -> Column:
        return record(
            hash=F.conv(F.substring_index(anchor, ":", -1), 16, 10).cast("long"),
            start=F.substring_index(anchor, ":", 1).cast("int"),
        )

    return F.transform(F.split(fingerprint, " "), parse)


def _map_runs(
    items: Column,
    is_same_run: Callable[[Column, Column], Column],
    map_run: Callable[[Column, Column, Column, Column], Column],
) -> Column:
    """Sort a non-empty array, split it into runs and apply `map_run` to each run.

    Adjacent items belong to one run if `is_same_run(previous, current)` is true. `map_run` receives
    the sorted items and the start indices of the current run and the next two.
    """

    def map_sorted_items(sorted_items: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~is_same_run(
                F.get(sorted_items, index - 1), F.get(sorted_items, index)
            ).eqNullSafe(True)

        def map_boundaries(boundaries: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.size(boundaries) - 2),
                lambda run_index: map_run(
                    sorted_items, *(F.get(boundaries, run_index + i) for i in range(3))
                ),
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(sorted_items)), is_boundary),
            map_boundaries,
        )

    return let(F.sort_array(items), map_sorted_items)


def _match_anchors(left: Column, right: Column) -> Column:
    """Pair the n-th occurrence of each hash in `left` with the n-th in `right`, using a single sort."""

    def tag_with_side(anchors: Column, side: int) -> Column:
        return F.transform(
            anchors,
            lambda anchor, i: record(
                hash=anchor["hash"], side=F.lit(side), n=i, start=anchor["start"]
            ),
        )

    def has_same_hash_and_side(previous: Column, current: Column) -> Column:
        return (previous["hash"] == current["hash"]) & (
            previous["side"] == current["side"]
        )

    def pair_occurrences(
        occurrences: Column, left_start: Column, right_start: Column, end: Column
    ) -> Column:
        def build_pair(i: Column) -> Column:
            left_anchor = F.get(occurrences, left_start + i)
            right_anchor = F.get(occurrences, right_start + i)
            return record(
                shift=right_anchor["start"] - left_anchor["start"],
                n=left_anchor["n"],
                start=left_anchor["start"],
            )

        pairs = F.transform(
            F.sequence(
                F.lit(0), F.least(right_start - left_start, end - right_start) - 1
            ),
            build_pair,
        )
        return F.when(
            F.get(occurrences, left_start)["hash"]
            == F.get(occurrences, right_start)["hash"],
            pairs,
        )

    pairs_by_hash = _map_runs(
        F.concat(tag_with_side(left, 0), tag_with_side(right, 1)),
        has_same_hash_and_side,
        pair_occurrences,
    )
    return F.flatten(F.filter(pairs_by_hash, F.isnotnull))


def shared_passages(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Find passages shared by two texts: runs of consecutive matching anchors at a constant offset.

    Each passage has `left_start` and `right_start` word offsets, `n_anchors`, and `reach`, the
    distance between the starts of its first and last anchors. Passages are sorted by `left_start`.
    """
    left, right = as_column(left), as_column(right)

    def is_same_passage(previous: Column, current: Column) -> Column:
        return (previous["shift"] == current["shift"]) & (
            previous["n"] + 1 == current["n"]
        )

    def build_passage(matches: Column, start: Column, end: Column, _: Column) -> Column:
        first = F.get(matches, start)
        last = F.get(matches, end - 1)
        return record(
            left_start=first["start"],
            right_start=first["start"] + first["shift"],
            n_anchors=end - start,
            reach=last["start"] - first["start"],
        )

    passages = F.sort_array(
        _map_runs(_match_anchors(left, right), is_same_passage, build_passage)
    )
    return F.when(F.arrays_overlap(left["hash"], right["hash"]), passages).otherwise(
        F.array()
    )


def anchor_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of two texts' anchors and anchor transitions that lie in shared passages.

    The score is 1 for identical anchors, about 0.5 if half of the text is shared, and 0 if no
    anchors match. Moving a passage loses only the transitions at its boundaries.
    """
    n_shared = F.aggregate(
        shared_passages(left, right),
        F.lit(0),
        lambda acc, passage: acc + 2 * passage["n_anchors"] - 1,
    )
    return n_shared / (F.size(left) + F.size(right) - 1)
