"""Exact text deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass sets a few bits per text and records which bits were set more than once. The second
probes each text against those bits. Only candidate duplicates are shuffled and compared by
SHA-256; all other rows skip the shuffle. A false positive shuffles an extra row but never affects
the result.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.llm.documents import null_to_empty
from flintmill.operators.joins import with_group_totals
from flintmill.workspace import materialize, store_table

# Each text sets one bit in each 16-bit lane of one 64-bit block.
_LANES, _LANE_BITS = 4, 16
# Caps the broadcast filter at 16 MB, enough for ten million duplicated texts at a false positive
# rate below 1%. Beyond that, progressively more rows are shuffled.
MAX_FILTER_BLOCKS = 2**21


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(n_blocks))


def _bloom_mask() -> Column:
    def build_lane_mask(lane: int) -> Column:
        bit_index = (
            F.pmod(F.hash(F.lit(lane), "digest"), F.lit(_LANE_BITS)) + lane * _LANE_BITS
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    return reduce(Column.bitwiseOR, map(build_lane_mask, range(_LANES)))


class DuplicateBloomFilter:
    """A blocked Bloom filter of the `digest` values that occur more than once."""

    def __init__(self, digests: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS):
        """Build a sparse filter with 1-2 blocks per row, then fold it to at most `max_blocks`."""
        n_sparse_blocks = 1 << digests.count().bit_length()
        self.n_blocks = min(n_sparse_blocks, 1 << (max_blocks.bit_length() - 1))

        # These aggregates combine map-side, however many duplicates a text has. XOR parity reveals
        # bits set an even number of times. If those don't account for every extra hit, some bit was
        # set at least three times, so all set bits in the block are treated as repeated.
        set_bits = F.bit_or("bits")
        even_parity_bits = set_bits.bitwiseXOR(F.bit_xor("bits"))
        extra_hits = F.count("*") * _LANES - F.bit_count(set_bits)
        repeated_bits = F.when(
            extra_hits == F.bit_count(even_parity_bits), even_parity_bits
        ).otherwise(set_bits)
        lanes = (
            F.shiftrightunsigned("repeated", i * _LANE_BITS) for i in range(_LANES)
        )
        all_lanes_nonzero = reduce(
            operator.and_, (lane % 2**_LANE_BITS != 0 for lane in lanes)
        )
        self.blocks = materialize(
            digests.select(
                _block(n_sparse_blocks).alias("block"), _bloom_mask().alias("bits")
            )
            .groupBy("block")
            .agg(repeated_bits.alias("repeated"))
            .filter(all_lanes_nonzero)
            .groupBy((F.col("block") % self.n_blocks).alias("block"))
            .agg(F.bit_or("repeated").alias("repeated"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` by `digest` into definitely unique rows and candidate duplicates."""
        join_condition = _block(self.n_blocks) == F.col("block")
        probed = df.join(F.broadcast(self.blocks), join_condition, "left")
        is_candidate = (
            F.col("repeated").bitwiseAND(_bloom_mask()).eqNullSafe(_bloom_mask())
        )
        unique, candidates = (
            probed.filter(condition) for condition in (~is_candidate, is_candidate)
        )
        return unique.select(df.columns), candidates.select(df.columns)


def _digest() -> Column:
    return F.unhex(F.sha2(null_to_empty(), 256)).alias("digest")


def exact_duplicates(
    docs: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Rows are duplicates if their text is identical, treating null text as empty. Each group keeps
    the row with the largest id, with null ids sorting lowest. Exactly one row is kept even if that
    id is duplicated. The text is scanned once. Empty input produces an empty result.
    """
    row_number = F.monotonically_increasing_id().alias("row_number")
    digests = store_table(docs.select("doc_id", row_number, _digest()))
    unique, candidates = DuplicateBloomFilter(digests, max_filter_blocks).split(digests)
    row_key = F.struct("doc_id", "row_number")
    singletons = unique.withColumns(
        {"keeper": row_key, "group_size": F.lit(1).cast("long")}
    )
    grouped = with_group_totals(
        candidates, ["digest"], keeper=F.max(row_key), group_size=F.count("*")
    )
    return singletons.unionByName(grouped).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keeper.row_number") == F.col("row_number")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Deduplicate documents using the same rules as `exact_duplicates`, preserving all columns."""
    hashed_docs = docs.select(F.struct("*").alias("document"), "doc_id", _digest())
    unique, candidates = DuplicateBloomFilter(
        hashed_docs.select("digest"), max_filter_blocks
    ).split(hashed_docs)
    deduplicated = candidates.groupBy("digest").agg(
        F.max_by("document", F.struct("doc_id")).alias("document")
    )
    return unique.select("document.*").union(deduplicated.select("document.*"))
