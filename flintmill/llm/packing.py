"""Pack documents into fixed-length training sequences by concatenating and splitting.

The first pass tokenizes each document and records its offset within its partition. Prefix sums of
the per-partition token counts convert that offset into a position in a global token stream, which
the second pass splits into sequences. Neither pass shuffles text or tokens.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flintmill.functions.columns import let, record
from flintmill.functions.numbers import floor_divide
from flintmill.llm.arrays import lengths_to_offsets
from flintmill.llm.documents import valid_text
from flintmill.llm.tasks import broadcast, iter_slices
from flintmill.llm.tokenizing import ID_TYPE, Encoder
from flintmill.workspace import store_table

# Large slices reduce how often the encoder searches its word cache.
_SLICE_BYTES = 2**23


def _id_bytes(token_id: int) -> bytes:
    return np.array(token_id, ID_TYPE).tobytes()


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    position = 0
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            ids = encoder.value.encode(batch["text"][row_slice])
            ids = pc.binary_join_element_wise(ids, _id_bytes(end_id), b"")
            offsets = position + lengths_to_offsets(
                pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize
            )
            position = offsets[-1]
            yield pa.record_batch(
                [batch["doc_id"][row_slice], ids, np.diff(offsets), offsets[:-1]],
                ["doc_id", "ids", "doc_tokens", "position"],
            )


def _assign_global_positions(tokenized_df: DataFrame) -> DataFrame:
    """Offset `position` by the token count of earlier partitions. Collects one total per input task."""
    totals = (
        tokenized_df.groupBy("part")
        .agg(F.sum("doc_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "base": lengths_to_offsets(totals["n"].to_numpy())[:-1],
        }
    )
    joined_df = tokenized_df.join(
        F.broadcast(tokenized_df.sparkSession.createDataFrame(offsets)), "part"
    )
    return joined_df.withColumn("position", F.col("base") + F.col("position"))


def _split_at_sequence_boundaries(ids: Column, sequence_length: int) -> Column:
    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")

    def build_chunk(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_length
        chunk_start = F.greatest(doc_start, sequence_start)
        start = chunk_start - doc_start
        length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
        return record(
            start=start,
            length=length,
            sequence_id=sequence_id,
            offset=chunk_start - sequence_start,
            ids=F.substring(
                ids, start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
            ),
        )

    sequence_ids = F.sequence(
        *(floor_divide(bound, sequence_length) for bound in (doc_start, doc_end - 1))
    )
    return F.transform(sequence_ids, build_chunk)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    sequence_length: int = 2048,
    end_id: int = 1,
    shuffle_seed: int | None = None,
) -> DataFrame:
    """Concatenate the documents' tokens and split them into sequences of `sequence_length` tokens.

    Returns one row per document chunk: `doc_id`, `doc_tokens`, the chunk's `start` within the
    document, its `length`, its `sequence_id`, its `offset` within that sequence, and its `ids` as
    little-endian unsigned 32-bit integers. Only the last sequence can be incomplete.

    Every row is packed and terminated with `end_id`, so null or empty text yields only that token.
    Row order is preserved unless `shuffle_seed` is set, which randomizes it within each partition
    to spread out duplicate rows. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be at least 1, not {sequence_length}")
    texts_df = docs.select("doc_id", valid_text().alias("text"))
    if shuffle_seed is not None:
        texts_df = texts_df.sortWithinPartitions(F.rand(shuffle_seed))
    encoder = broadcast(docs.sparkSession, Encoder(vocabulary_file))
    token_fields = StructType.fromDDL("ids binary, doc_tokens bigint, position bigint")
    schema = StructType([texts_df.schema["doc_id"], *token_fields])
    encoded_df = texts_df.mapInArrow(
        partial(_tokenize, encoder=encoder, end_id=end_id), schema
    )
    # Store the result so that positions stay stable when downstream tasks are retried.
    tokenized_df = store_table(encoded_df.withColumn("part", F.spark_partition_id()))
    chunks = let(
        F.col("ids"), lambda ids: _split_at_sequence_boundaries(ids, sequence_length)
    )
    return _assign_global_positions(tokenized_df).select(
        "doc_id", "doc_tokens", F.inline(chunks)
    )


def assemble_sequences(
    chunks_df: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble the chunks from `pack_documents` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `boundaries` and `ids`. `boundaries` lists the `offset`,
    `doc_id`, `start` and `length` of each chunk. A short sequence is padded to `sequence_length`,
    unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    parts = F.col("parts")
    boundary = F.struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("parts"),
    )
    ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens)
        .otherwise(sequence_length)
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        n_tokens,
        parts["boundary"].alias("boundaries"),
        F.rpad(ids, padded_length * ID_TYPE.itemsize, F.lit(_id_bytes(pad_id))).alias(
            "ids"
        ),
    )
