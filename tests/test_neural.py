"""Tests for neural network gradient computation and training."""

import numpy as np
import pyarrow as pa
import pytest

from flintmill.ml.neural import Network
from flintmill.ml.passes import sum_over_batches

INPUTS = np.random.default_rng(0).normal(size=(700, 2))
EXAMPLES = {"inputs": INPUTS.tolist(), "label": (INPUTS.prod(axis=1) > 0).astype(int)}


def test_gradient_matches_finite_differences():
    layer_sizes = [2, 4, 3, 2]
    batch = pa.record_batch(EXAMPLES)
    weights = Network.untrained(layer_sizes).weights.astype(float)

    def compute_loss(delta):
        return Network(layer_sizes, weights + delta).loss_and_gradient(batch)[0]

    numerical_grad = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert Network(layer_sizes, weights).loss_and_gradient(batch)[1:] == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_distributed_loss_and_gradient_match_single_batch(spark):
    network = Network.untrained([2, 5, 2])
    expected = network.loss_and_gradient(pa.record_batch(EXAMPLES))
    df = spark.createDataFrame(pa.table(EXAMPLES)).repartition(3)
    actual = sum_over_batches(df, network.loss_and_gradient, len(expected))
    assert actual == pytest.approx(expected, abs=1e-3)


def test_deep_network_learns_nonlinear_boundary_in_few_iterations(spark):
    df = spark.createDataFrame(pa.table(EXAMPLES))
    network = Network.fit(df, [2, 30, 30, 30, 2], max_iterations=15, tolerance=1e-3)
    predictions = df.select("label", network.probabilities("inputs")).collect()
    assert np.mean([label == np.argmax(probs) for label, probs in predictions]) > 0.9
    assert [sum(probs) for _, probs in predictions] == pytest.approx([1] * len(INPUTS))
