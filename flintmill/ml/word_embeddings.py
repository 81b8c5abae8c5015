"""Word embeddings as a DataFrame, using Hellinger PCA (Lebret and Collobert, 2014).

Each word is represented by co-occurrence counts, with context words hashed into a fixed number of
slots. Only a slot-by-slot matrix is collected to the driver, so the vocabulary size is unlimited.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.vectors import constant_vector
from flintmill.operators.joins import join_salted
from flintmill.workspace import store_table

# Approximate token count of a block of whole documents. Tasks pre-aggregate each block, emitting
# one row per distinct term rather than one per occurrence.
_TOKENS_PER_BLOCK = 2**20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block with its distinct terms and the term ID and row index of every token."""
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["tokens"]).fill_null(0).to_numpy())
        starts = np.flatnonzero(np.diff(ends // _TOKENS_PER_BLOCK, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            block = batch[start:end]
            encoded = pc.dictionary_encode(
                block["tokens"].flatten(), null_encoding="encode"
            )
            row_ids = pc.list_parent_indices(block["tokens"]).to_numpy()
            yield block, encoded.dictionary, encoded.indices.to_numpy().astype(
                np.int64
            ), row_ids


def _group_entries_by_term(
    term_ids: np.ndarray, n_terms: int, **entries: object
) -> dict[str, pa.Array]:
    """Group each column of `entries` into one list per term. Input must be sorted by `term_ids`."""
    offsets = np.searchsorted(term_ids, np.arange(n_terms + 1)).astype(np.int32)
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }


def _count_contexts(
    batches: Iterator[pa.RecordBatch], reach: int, n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences within `reach` tokens, per block, `term` and context `slot`."""
    for block, terms, term_ids, row_ids in _blocks(batches):
        slots = block["slots"].flatten().to_numpy()
        term_offsets = term_ids * n_slots
        cooccurrences = [term_offsets + slots]
        for distance in range(1, reach + 1):
            same_document = row_ids[distance:] == row_ids[:-distance]
            cooccurrences.append(
                (term_offsets[distance:] + slots[:-distance])[same_document]
            )
            cooccurrences.append(
                (term_offsets[:-distance] + slots[distance:])[same_document]
            )
        pairs, counts = np.unique(np.concatenate(cooccurrences), return_counts=True)
        entries = {"slot": (pairs % n_slots).astype(np.int32), "count": counts}
        yield pa.record_batch(
            {
                "term": terms,
                **_group_entries_by_term(pairs // n_slots, len(terms), **entries),
            }
        )


def _merge_contexts(
    batches: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts into one context profile per term. Input must be sorted by `term`."""

    def build_profiles(terms: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        ids, slots = np.nonzero(counts)
        roots = np.sqrt(counts[ids, slots] / counts.sum(axis=1)[ids])
        lists = _group_entries_by_term(
            ids, len(terms), slots=slots.astype(np.int32), roots=roots
        )
        return pa.record_batch({"term": terms, **lists})

    # Carry over each batch's last term, since its rows may continue in the next batch.
    carry = pa.array([], pa.string())
    carry_counts = np.zeros((0, n_slots))
    for batch in batches:
        terms = pa.concat_arrays([carry.cast(batch["term"].type), batch["term"]])
        encoded = pc.dictionary_encode(terms, null_encoding="encode")
        terms, ids = encoded.dictionary, encoded.indices[
            len(carry) :
        ].to_numpy().astype(np.int64)
        cells = (
            ids[pc.list_parent_indices(batch["slot"])] * n_slots
            + batch["slot"].flatten()
        )
        counts = np.bincount(cells, batch["count"].flatten(), len(terms) * n_slots)
        counts = counts.reshape(-1, n_slots)
        counts[: len(carry)] += carry_counts
        yield build_profiles(terms[:-1], counts[:-1])
        carry, carry_counts = terms[-1:], counts[-1:]
    yield build_profiles(carry, carry_counts)


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an inverted index per `block`: each `term` with `document` and `term_count` lists."""
    for block_index, (block, terms, term_ids, row_ids) in enumerate(_blocks(batches)):
        pairs, counts = np.unique(term_ids * len(block) + row_ids, return_counts=True)
        keys = block["document"].take(pairs % len(block))
        entries = {"document": keys, "term_count": counts.astype(np.int32)}
        postings = _group_entries_by_term(pairs // len(block), len(terms), **entries)
        block_ids = np.full(
            len(terms), TaskContext.get().partitionId() << 32 | block_index
        )
        yield pa.record_batch({"block": block_ids, "term": terms, **postings})


def _context_profiles(documents: DataFrame, reach: int, n_slots: int) -> DataFrame:
    """Return each term's context `slots` and the square `roots` of their relative frequencies.

    The context window covers the term itself and `reach` tokens on either side.
    """
    count = partial(_count_contexts, reach=reach, n_slots=n_slots)
    merge = partial(_merge_contexts, n_slots=n_slots)
    hashed = F.transform("tokens", lambda token: F.pmod(F.hash(token), F.lit(n_slots)))
    return (
        documents.select("tokens", hashed.alias("slots"))
        .mapInArrow(count, "term string, slot array<int>, count array<long>")
        .repartition("term")
        .sortWithinPartitions("term")
        .mapInArrow(merge, "term string, slots array<int>, roots array<double>")
    )


def _cross_products(
    batches: Iterator[pa.RecordBatch], n_slots: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's Gram matrix. An extra column of ones also gives the column sums."""
    gram = np.zeros((n_slots + 1, n_slots + 1))
    for batch in batches:
        matrix = np.zeros((len(batch), n_slots + 1))
        rows = pc.list_parent_indices(batch["slots"])
        matrix[rows, batch["slots"].flatten()] = batch["roots"].flatten()
        matrix[:, -1] = 1
        gram += matrix.T @ matrix
    cells = np.flatnonzero(gram)
    yield pa.record_batch({"cell": cells, "value": gram.flat[cells]})


def word_embeddings(
    documents: DataFrame, size: int, reach: int = 2, n_slots: int = 128
) -> DataFrame:
    """Compute a `size`-dimensional `vector` per `term` in `tokens`, with no frequency cutoff."""
    if size > n_slots:
        raise ValueError(f"{n_slots} slots can't give vectors of {size} numbers")
    profiles = store_table(_context_profiles(documents, reach, n_slots))
    products = (
        profiles.drop("term")
        .mapInArrow(
            partial(_cross_products, n_slots=n_slots), "cell long, value double"
        )
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    gram = np.zeros((n_slots + 1, n_slots + 1))
    gram.flat[products["cell"].to_numpy()] = products["value"].to_numpy()
    mean = gram[-1, :-1] / max(gram[-1, -1], 1)
    _, eigvecs = np.linalg.eigh(gram[:-1, :-1] - np.outer(mean, gram[-1, :-1]))

    def project(component: np.ndarray) -> Column:
        component = component * np.sign(component[np.abs(component).argmax()])
        weights = constant_vector(component.tolist())
        weighted = F.zip_with("slots", "roots", lambda slot, root: weights[slot] * root)
        return F.aggregate(
            weighted, F.lit(-float(mean @ component)), lambda acc, x: acc + x
        )

    return profiles.select(
        "term", F.array(*map(project, eigvecs.T[::-1][:size])).alias("vector")
    )


def mean_word_vectors(documents: DataFrame, key: str, size: int) -> DataFrame:
    """Return each document's `n_tokens` and mean word `vector` (zeros for empty documents)."""
    embeddings = word_embeddings(documents, size)
    key_type = documents.schema[key].dataType.simpleString()
    postings = documents.select(F.col(key).alias("document"), "tokens").mapInArrow(
        _count_uses,
        f"block long, term string, document array<{key_type}>, term_count array<int>",
    )
    # Repartition by block so each document's vectors are summed map-side before the next shuffle.
    doc_terms = (
        join_salted(store_table(postings), embeddings, ["term"])
        .repartition("block")
        .select("vector", F.inline(F.arrays_zip("document", "term_count")))
        .withColumnRenamed("document", key)
    )
    tf = F.col("term_count")
    mean = F.array(
        *(F.sum(F.col("vector")[dim] * tf) / F.sum(tf) for dim in range(size))
    )
    doc_vectors = doc_terms.groupBy(key).agg(
        F.sum(tf).alias("n_tokens"), mean.alias("vector")
    )
    return (
        documents.select(key)
        .join(doc_vectors, key, "left")
        .fillna({"n_tokens": 0})
        .withColumn("vector", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)))
    )
