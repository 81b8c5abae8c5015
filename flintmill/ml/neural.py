"""A feed-forward neural network classifier, trained with full-batch L-BFGS.

Tasks run matrix multiplications in NumPy, in single precision. Hidden layers use tanh activations,
which are as expressive as sigmoids but converge in fewer iterations because they are zero-centred.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.ml.passes import repartition_for_cores, sum_over_batches, tiles
from flintmill.ml.training import SEED
from flintmill.workspace import materialize_counted

_ROWS_PER_TILE = 256
_LBFGS_HISTORY_SIZE = 10
# Training has converged once the loss decrease over this many iterations is within the tolerance.
_CONVERGENCE_WINDOW = 20
# The line search halves a step until it achieves this fraction of the predicted loss decrease.
_ARMIJO_CONSTANT = 1e-4
_MAX_BACKTRACKING_STEPS = 20


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Compute the L-BFGS descent direction from past (step, gradient difference) pairs."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS. `tolerance` is relative to the initial loss."""
    loss, gradient = objective(params)
    min_improvement = tolerance * loss
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([loss], _CONVERGENCE_WINDOW)
    for _ in range(max_iterations):
        step = _lbfgs_direction(gradient, history)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            loss, next_gradient = objective(params + step)
            if loss <= losses[-1] + _ARMIJO_CONSTANT * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := next_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params, gradient = params + step, next_gradient
        if losses[0] - loss <= min_improvement:
            break
        losses.append(loss)
    return params


def _as_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    return np.asarray(features.flatten(), np.float32).reshape(-1, n_features)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with layer `sizes` (input to output) and a flat `weights` array."""

    sizes: Sequence[int]
    weights: np.ndarray

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int = SEED) -> Self:
        """Initialise random weights, scaled by fan-in to preserve variance across layers."""
        rng = np.random.default_rng(seed)
        layers = (
            rng.normal(0, (n + 1) ** -0.5, (n + 1) * m) for n, m in pairwise(sizes)
        )
        return cls(sizes, np.concatenate(list(layers), dtype=np.float32))

    @classmethod
    def fit(
        cls, df: DataFrame, sizes: Sequence[int], max_iterations: int, tolerance: float
    ) -> Self:
        """Train to predict `label` from the `inputs` array. Each iteration scans all rows."""
        train_df = df.select(F.col("inputs").cast("array<float>"), "label")
        train_df, n_examples = materialize_counted(repartition_for_cores(train_df))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            network = cls(sizes, weights.astype(np.float32))
            sums = sum_over_batches(
                train_df, network.loss_and_gradient, 1 + len(weights)
            )
            return sums[0] / n_examples, sums[1:] / n_examples

        x0 = cls.untrained(sizes).weights.astype(float)
        return cls(
            sizes,
            _minimise(objective, x0, max_iterations, tolerance).astype(np.float32),
        )

    def _by_layer(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split `flat` into per-layer views of shape (inputs + 1, units), with the biases last."""
        ends = np.cumsum([(n + 1) * m for n, m in pairwise(self.sizes)])
        return [
            part.reshape(-1, m) for part, m in zip(np.split(flat, ends), self.sizes[1:])
        ]

    @staticmethod
    def _forward(
        layers: list[np.ndarray], inputs: np.ndarray
    ) -> tuple[list, np.ndarray]:
        """Return each layer's input activations and the class log-probabilities."""
        activations = [inputs]
        for layer in layers[:-1]:
            pre_activation = activations[-1] @ layer[:-1]
            pre_activation += layer[-1]
            activations.append(np.tanh(pre_activation, out=pre_activation))
        logits = (activations[-1] @ layers[-1][:-1] + layers[-1][-1]).astype(float)
        logits -= logits.max(axis=1, keepdims=True)
        return activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def loss_and_gradient(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the batch's summed cross-entropy loss followed by its gradient, in one array."""
        inputs = _as_matrix(batch["inputs"], self.sizes[0])
        labels = batch["label"].to_numpy()
        loss, gradient = 0.0, np.zeros_like(self.weights)
        layers = self._by_layer(self.weights)
        layer_grads = self._by_layer(gradient)
        for tile in tiles(len(batch), _ROWS_PER_TILE):
            activations, log_probs = self._forward(layers, inputs[tile])
            one_hot = labels[tile, None] == np.arange(self.sizes[-1])
            loss -= log_probs[one_hot].sum()
            deltas = (np.exp(log_probs) - one_hot).astype(gradient.dtype)
            for i, activation in reversed(list(enumerate(activations))):
                layer_grads[i][:-1] += activation.T @ deltas
                layer_grads[i][-1] += deltas.sum(axis=0)
                if i > 0:
                    deltas = deltas @ layers[i][:-1].T
                    deltas *= np.subtract(
                        1, np.square(activation, out=activation), out=activation
                    )
        return np.append(loss, gradient)

    def probabilities(self, input_col: str) -> Column:
        """Return an array column of predicted class probabilities."""
        # In double precision, a row's position in its tile only affects digits that are rounded off.
        layers = self._by_layer(self.weights.astype(float))

        def predict_batch(features: pa.Array) -> pa.Array:
            matrix = _as_matrix(features, self.sizes[0])
            log_probs = np.empty((len(matrix), self.sizes[-1]))
            for tile in tiles(len(matrix), _ROWS_PER_TILE):
                log_probs[tile] = self._forward(layers, matrix[tile])[1]
            unnormalised = np.exp(log_probs.round(6))
            probs = unnormalised / unnormalised.sum(axis=1, keepdims=True)
            row_probs = pa.FixedSizeListArray.from_arrays(probs.ravel(), self.sizes[-1])
            return row_probs.cast(pa.list_(pa.float64()))

        return F.arrow_udf(predict_batch, "array<double>")(input_col)
