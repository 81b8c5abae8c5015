"""TF-IDF vectorisation. Input DataFrames have a unique document key and a `tokens` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.columns import evaluate_once, array_value_counts
from flintmill.functions.vectors import constant_vector
from flintmill.operators.joins import join_lookup
from flintmill.operators.ranking import top_k
from flintmill.workspace import store_table


def _smoothed_idf(documents: DataFrame, doc_count: Column) -> Column:
    return F.log((documents.agg(F.count("*")).scalar() + 1) / (doc_count + 1))


def term_counts(documents: DataFrame, key: str) -> DataFrame:
    """Return one row per document and `term`, with its frequency in `term_count`."""
    return documents.select(
        key, F.inline(array_value_counts("tokens", "term", "term_count"))
    )


def vocabulary(counts: DataFrame, size: int, min_documents: int = 1) -> DataFrame:
    """Return the `size` most frequent terms, with a zero-based `term_index` and `doc_count`."""
    term_stats = (
        counts.groupBy("term")
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("doc_count"))
        .filter(F.col("doc_count") >= min_documents)
    )
    top_terms = top_k(term_stats, [F.desc("occurrences"), "term"], size)
    return top_terms.select(
        (F.col("place") - 1).alias("term_index"), "term", "doc_count"
    )


def term_vectors(
    documents: DataFrame,
    key: str,
    size: int,
    min_documents: int = 1,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Return each document's in-vocabulary term counts and TF-IDF weights, in long format."""
    counts = store_table(
        term_counts(documents, key).filter(~F.col("term").isin(list(stop_words)))
    )
    vocab = vocabulary(counts, size, min_documents)
    vocab = vocab.withColumn("idf", _smoothed_idf(documents, F.col("doc_count")))
    weight = (F.col("term_count") * F.col("idf")).alias("weight")
    matched = join_lookup(counts, vocab, ["term"], "inner")
    return matched.select(key, "term_index", "term", "term_count", weight)


def hashed_vectors(
    documents: DataFrame, key: str, n_slots: int, min_documents: int = 1
) -> DataFrame:
    """Return each document's `n_tokens`, non-empty `slots`, their `counts` and TF-IDF `weights`.

    Feature hashing maps tokens to slots, so no vocabulary is built. Slots with a document
    frequency below `min_documents` get a weight of 0.
    """
    hashed = F.transform("tokens", lambda token: F.pmod(F.hash(token), F.lit(n_slots)))
    entries = evaluate_once(array_value_counts(hashed, "slots", "counts")).alias(
        "entries"
    )
    slot_counts = documents.select(key, entries)
    vectors = store_table(slot_counts.select(key, "entries.slots", "entries.counts"))
    doc_count = F.col("count")
    idf_by_slot = dict(
        vectors.select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .filter(doc_count >= min_documents)
        .select("slot", _smoothed_idf(vectors, doc_count))
        .collect()
    )
    # Inline the IDF values as a constant array so documents can be weighted without a shuffle.
    idf = constant_vector([idf_by_slot.get(slot, 0.0) for slot in range(n_slots)])
    return vectors.select(
        key,
        F.aggregate("counts", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_tokens"
        ),
        "slots",
        "counts",
        F.zip_with("slots", "counts", lambda slot, tf: tf * idf[slot]).alias("weights"),
    )
