"""Tests for LDA topic inference over batches of documents."""

from math import lgamma

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from flintmill.ml.passes import sum_over_batches
from flintmill.ml.topics import fit_topics
from flintmill.workspace import materialize

THEMES = np.array([[3, 2, 3, 0, 0, 0], [0, 0, 0, 2, 3, 1]])
COUNTS = np.random.default_rng(0).poisson(
    np.repeat([*THEMES, [0] * 6], [300, 200, 5], axis=0)
)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(Vectors.sparse(6, np.flatnonzero(row), row[row > 0]),) for row in COUNTS]
    return materialize(spark.createDataFrame(rows, ["features"]))


digamma = np.vectorize(lambda x: (lgamma(x + 1e-5) - lgamma(x - 1e-5)) / 2e-5)
trigamma = np.vectorize(
    lambda x: (lgamma(x + 1e-4) - 2 * lgamma(x) + lgamma(x - 1e-4)) / 1e-8
)


def reference_online_lda_update(topics, prior, learning_rate):
    """Run one online variational Bayes update with explicit per-term topic assignments."""
    e_log_beta = digamma(topics) - digamma(topics.sum(axis=1, keepdims=True))
    gamma = np.ones((len(nonempty_docs := COUNTS[COUNTS.any(axis=1)]), 2))
    for _ in range(60):
        weights = np.exp(digamma(gamma)[:, :, None] + e_log_beta)
        topic_counts = (
            nonempty_docs[:, None] * weights / weights.sum(axis=1, keepdims=True)
        )
        gamma = prior + topic_counts.sum(axis=2)
    e_log_theta = digamma(gamma) - digamma(gamma.sum(axis=1, keepdims=True))
    gradient = e_log_theta.mean(axis=0) - digamma(prior) + digamma(prior.sum())
    newton_step = np.linalg.solve(
        trigamma(prior.sum()) - np.diag(trigamma(prior)), gradient
    )
    return (1 - learning_rate) * topics + learning_rate * (
        topic_counts.sum(axis=0) + 1 / 2
    ), prior - learning_rate * newton_step


def test_batched_lda_matches_reference_implementation(documents):
    lda = LDA(k=2, maxIter=6, subsamplingRate=1.0, learningOffset=1, seed=1)
    # With this prior, each document's topic mixture converges quickly to a unique optimum.
    lda.setDocConcentration([1.5])
    topics = lda.copy().setMaxIter(0).fit(documents).topicsMatrix().toArray().T
    prior = np.full(2, 1.5)
    for iteration in range(1, 7):
        topics, prior = reference_online_lda_update(
            topics, prior, (1 + iteration) ** -0.51
        )
    expected = topics / topics.sum(axis=1, keepdims=True)
    assert fit_topics(documents, lda) == pytest.approx(expected, abs=2e-3)


def test_each_iteration_counts_all_term_occurrences(documents, monkeypatch):
    term_counts = []

    def spy_sum_over_batches(*args):
        sums = sum_over_batches(*args)
        term_counts.append(sums.reshape(2, -1)[:, :-1].sum(axis=0))
        return sums

    monkeypatch.setattr("flintmill.ml.topics.sum_over_batches", spy_sum_over_batches)
    fit_topics(documents, LDA(k=2, maxIter=2, subsamplingRate=1.0, seed=1))
    assert np.array(term_counts) == pytest.approx(
        np.array([COUNTS.sum(axis=0)] * 2), abs=0.01
    )


def test_fit_topics_rejects_subsampling(documents):
    lda = LDA(k=2, maxIter=1, subsamplingRate=0.5)
    with pytest.raises(ValueError, match="subsampling rate of 1"):
        fit_topics(documents, lda)
