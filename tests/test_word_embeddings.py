"""Tests for word embeddings built from blockwise co-occurrence counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flintmill.ml import word_embeddings
from flintmill.operators.joins import join_salted
from flintmill.session import overridden
from flintmill.workspace import materialize


def test_mean_word_vectors_matches_reference_and_joins_terms_once_per_block(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vocab = list("abcdefgé")
    docs = [rng.choice(vocab, n % 12).tolist() for n in range(120)] + [None]
    df = spark.createDataFrame(list(enumerate(docs)), "id long, tokens array<string>")
    join_input_counts = []

    def spy_join_salted(terms_df, *args):
        join_input_counts.append(terms_df.count())
        return join_salted(terms_df, *args)

    monkeypatch.setattr(word_embeddings, "join_salted", spy_join_salted)
    monkeypatch.setattr(word_embeddings, "_TOKENS_PER_BLOCK", 100)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        means = word_embeddings.mean_word_vectors(
            materialize(df.coalesce(1)), "id", 3
        ).collect()
    assert join_input_counts[0] <= 10 * len(vocab)

    word_hashes = (
        spark.range(1).select(*(F.hash(F.lit(word)) for word in vocab)).first()
    )
    encoded_docs = [[vocab.index(word) for word in doc or []] for doc in docs]
    cooccurrences = np.zeros((len(vocab), 128))
    for doc in encoded_docs:
        for position, word in enumerate(doc):
            for context_word in doc[max(position - 2, 0) : position + 3]:
                cooccurrences[word, word_hashes[context_word] % 128] += 1
    sqrt_probs = np.sqrt(cooccurrences / cooccurrences.sum(axis=1, keepdims=True))
    centred = sqrt_probs - sqrt_probs.mean(axis=0)
    components = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:3]
    ]
    embeddings = centred @ np.transpose(components)
    for row, doc in zip(sorted(means), encoded_docs, strict=True):
        assert row.n_tokens == len(doc)
        assert row.vector == pytest.approx(
            embeddings[doc].sum(axis=0) / max(len(doc), 1)
        )
