"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Spark's LDA estimator infers topics one document at a time. Here it only supplies hyperparameters
and the random initialisation; updates run on thousands of documents at once, as matrix products.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintmill.ml.passes import repartition_for_cores, sum_over_batches, tiles
from flintmill.workspace import materialize, materialize_counted

# A document has converged once the mean absolute change in its topic counts is at most this.
_CONVERGENCE_TOLERANCE = 1e-3
_CELLS_PER_BLOCK = 2**22
_CELLS_PER_TILE = 2**16
# Prevents the product of two factors from underflowing in single precision.
_MIN_FACTOR = 1e-18
# Arguments are shifted by this much, into the range where the asymptotic series are accurate.
_SHIFT = 6


def _digamma(x: np.ndarray) -> np.ndarray:
    inverse = 1 / (x + _SHIFT)
    square = inverse * inverse
    series = inverse / 2 + square * (1 / 12 - square * (1 / 120 - square / 252))
    return -np.log(inverse) - series - sum(1 / (x + n) for n in range(_SHIFT))


def _trigamma(x: np.ndarray) -> np.ndarray:
    inverse = 1 / (x + _SHIFT)
    square = inverse * inverse
    series = inverse * (
        1 + inverse / 2 + square * (1 / 6 - square * (1 / 30 - square / 42))
    )
    return series + sum(1 / (x + n) ** 2 for n in range(_SHIFT))


def _dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(row), for each row of `concentrations`."""
    return _digamma(concentrations) - _digamma(
        concentrations.sum(axis=-1, keepdims=True)
    )


def _clipped_exp(log_values: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(log_values, np.log(_MIN_FACTOR), dtype=np.float32))


def _infer_topic_mixtures(
    counts: np.ndarray, by_topic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Infer each document's topic concentrations (gamma), iterating until it converges."""
    by_term = np.ascontiguousarray(by_topic.T)
    prior = prior.astype(np.float32)
    rows_per_tile = max(_CELLS_PER_TILE // counts.shape[1], 1)
    gamma = np.ones((len(counts), len(prior)), np.float32)
    final_gamma, doc_indices = np.empty(gamma.shape), np.arange(len(counts))
    is_active = np.ones(len(counts), bool)
    # Relax the tolerance for very long documents, where float precision limits convergence.
    tolerance = np.maximum(
        _CONVERGENCE_TOLERANCE * len(prior), 1e-5 * counts.sum(axis=1)
    )
    while len(counts):
        doc_factors = _clipped_exp(_digamma(gamma))
        multipliers = np.empty_like(gamma)
        for tile in tiles(len(counts), rows_per_tile):
            norm = doc_factors[tile] @ by_topic
            np.matmul(
                np.divide(counts[tile], norm, out=norm), by_term, out=multipliers[tile]
            )
        prev_gamma, gamma = gamma, prior + doc_factors * multipliers
        converged = is_active & (
            np.einsum("ij->i", np.abs(gamma - prev_gamma)) <= tolerance
        )
        final_gamma[doc_indices[converged]] = gamma[converged]
        is_active &= ~converged
        if np.count_nonzero(is_active) < 0.85 * len(is_active):
            counts, gamma, doc_indices, tolerance, is_active = (
                array[is_active]
                for array in (counts, gamma, doc_indices, tolerance, is_active)
            )
    return final_gamma


def _sufficient_statistics(
    batch: pa.RecordBatch, by_topic: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return each topic's expected term counts followed by its summed E[log(theta)], flattened."""
    stats = np.zeros((len(prior), by_topic.shape[1] + 1))
    for tile in tiles(len(batch), max(_CELLS_PER_BLOCK // by_topic.shape[1], 1)):
        indices = batch["indices"][tile]
        values = batch["values"][tile]
        terms = indices.flatten().dictionary_encode()
        term_ids = terms.dictionary.to_numpy()
        counts = np.zeros((len(indices), len(term_ids)), np.float32)
        counts[pc.list_parent_indices(indices), terms.indices] = values.flatten()
        term_factors = np.ascontiguousarray(by_topic[:, term_ids])
        log_theta = _dirichlet_expectation(
            _infer_topic_mixtures(counts, term_factors, prior)
        )
        doc_factors = _clipped_exp(log_theta)
        counts /= doc_factors @ term_factors
        stats[:, term_ids] += term_factors * (doc_factors.T @ counts)
        stats[:, -1] += log_theta.sum(axis=0)
    return stats.ravel()


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, step_size: float
) -> np.ndarray:
    """Take a Newton step towards the maximum-likelihood prior, if all values stay positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hess_diag = -_trigamma(prior)
    correction = (gradient / hess_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hess_diag).sum()
    )
    updated = prior - step_size * (gradient - correction) / hess_diag
    return updated if (updated > 0).all() else prior


def fit_topics(documents: DataFrame, lda: LDA) -> np.ndarray:
    """Fit LDA on the sparse term counts in `features` and return topic-by-term probabilities.

    The estimator must use the online optimizer with a subsampling rate of 1 (full batch).
    """
    if lda.getOptimizer() != "online" or lda.getSubsamplingRate() != 1:
        raise ValueError(
            "the learner must use the online optimizer with a subsampling rate of 1"
        )
    vectors = materialize(documents.select("features"))
    model = lda.copy().setMaxIter(0).fit(vectors)
    topics = model.topicsMatrix().toArray().T
    prior = model.estimatedDocConcentration().toArray()
    smoothing = lda.extractParamMap().get(lda.topicConcentration, 1 / len(prior))

    corpus = vectors.select(F.unwrap_udt("features").alias("vector"))
    corpus = corpus.select("vector.indices", "vector.values").filter(
        F.size("indices") > 0
    )
    corpus, n_documents = materialize_counted(repartition_for_cores(corpus))
    for iteration in range(1, lda.getMaxIter() + 1):
        # Only the ratios between a term's topic weights matter, so scale the largest to 1.
        log_beta = _dirichlet_expectation(topics)
        e_step = partial(
            _sufficient_statistics,
            by_topic=_clipped_exp(log_beta - log_beta.max(axis=0)),
            prior=prior,
        )
        stats = sum_over_batches(corpus, e_step, topics.size + len(prior)).reshape(
            len(prior), -1
        )
        step_size = (lda.getLearningOffset() + iteration) ** -lda.getLearningDecay()
        topics = (1 - step_size) * topics + step_size * (stats[:, :-1] + smoothing)
        if lda.getOptimizeDocConcentration():
            prior = _update_prior(prior, stats[:, -1] / n_documents, step_size)
    return topics / topics.sum(axis=1, keepdims=True)
