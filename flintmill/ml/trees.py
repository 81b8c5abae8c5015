"""Tree training on pre-aggregated examples, which avoids a full data scan per tree level.

Spark's trees only split on bin edges. Examples with the same label and the same bin for every
feature are therefore indistinguishable, and can be aggregated losslessly into one weighted row.
This pays off with few features, where bin combinations stay few regardless of the row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintmill.functions.numbers import null_to_zero
from flintmill.functions.randomness import poisson
from flintmill.ml.training import SEED
from flintmill.session import map_concurrently
from flintmill.workspace import materialize_counted

# Maximum number of quantiles used to approximate a feature's distribution before binning.
_QUANTILES = 10_000


def _compute_bin_edges(quantiles: Sequence[float], n_bins: int) -> list[float]:
    """Return midpoint edges for roughly equal-frequency bins, or one bin per value if they fit."""
    values, counts = np.unique(quantiles, return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= n_bins:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, rank in zip(
        midpoints, (cumulative_counts[:-1] + cumulative_counts[1:]) / 2
    ):
        if rank > (len(edges) + 1) * len(quantiles) / n_bins:
            edges.append(midpoint)
    return edges


def _bin_index(value: Column, edges: Sequence[float], offset: int = 0) -> Column:
    if not edges:
        return F.lit(offset)
    middle = len(edges) // 2
    lower = _bin_index(value, edges[:middle], offset)
    upper = _bin_index(value, edges[middle + 1 :], offset + middle + 1)
    return F.when(value <= edges[middle], lower).otherwise(upper)


def fit_quantile_bins(
    df: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, Column]:
    """Return a bin index expression per feature, with edges from the quantiles of all rows."""
    n_quantiles = min(df.count(), _QUANTILES)
    probabilities = ((np.arange(n_quantiles) + 0.5) / n_quantiles).tolist()
    quantiles = df.approxQuantile(list(features), probabilities, 0.25 / _QUANTILES)
    bin_edges = (_compute_bin_edges(values, n_bins) for values in quantiles)
    return {
        name: _bin_index(F.col(name), edges) for name, edges in zip(features, bin_edges)
    }


def to_feature_vector(bin_cols: Sequence[str]) -> Column:
    """Assemble bin index columns into the feature vector used for training and prediction."""
    return array_to_vector(F.array(*bin_cols).cast("array<double>"))


def aggregate_examples(
    df: DataFrame,
    key: str,
    bin_cols: Sequence[str],
    label_cols: Sequence[str],
    n_resamples: int,
) -> tuple[DataFrame, int]:
    """Group by bins and labels; return rows with `features` and `count`, and the number of groups.

    `resampled` holds each group's counts in `n_resamples` bootstrap samples, drawn per example.
    """
    sample_counts = (
        F.sum(poisson(1, SEED, f"resample {n}", key)) for n in range(n_resamples)
    )
    aggregated_df = df.groupBy(*bin_cols, *label_cols).agg(
        F.count("*").alias("count"), F.array(*sample_counts).alias("resampled")
    )
    return materialize_counted(
        aggregated_df.withColumn("features", to_feature_vector(bin_cols))
    )


@dataclass(frozen=True)
class Forest:
    """A random forest over aggregated examples. Spark's own would bootstrap whole groups."""

    trees: list[RandomForestClassificationModel]

    @classmethod
    def fit(cls, df: DataFrame, estimator: RandomForestClassifier) -> Self:
        """Fit each tree on its own bootstrap sample from `aggregate_examples`."""

        def fit_tree(i: int) -> RandomForestClassificationModel:
            sample = df.withColumn("count", F.col("resampled")[i]).filter("count > 0")
            tree = estimator.copy().setParams(
                numTrees=1,
                bootstrap=False,
                featureSubsetStrategy="sqrt",
                weightCol="count",
            )
            return tree.setSeed(estimator.getSeed() + i).fit(
                df if sample.isEmpty() else sample
            )

        return cls(
            map_concurrently(df.sparkSession, fit_tree, range(estimator.getNumTrees()))
        )

    def importances(self) -> np.ndarray:
        """Return normalised feature importances, averaged over the trees."""
        total = sum(tree.featureImportances.toArray() for tree in self.trees)
        return total / (total.sum() or 1)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add `output_col`, holding the class with the highest mean probability across trees."""
        scored = df
        prob_cols = [f"_vote_{n}" for n in range(len(self.trees))]
        for tree, prob_col in zip(self.trees, prob_cols):
            tree.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(
                prob_col
            )
            scored = tree.transform(scored)
        scored = scored.withColumns({c: vector_to_array(c) for c in prob_cols})
        classes = range(max(tree.numClasses for tree in self.trees))
        totals = F.array(
            *(sum(null_to_zero(F.get(c, n)) for c in prob_cols) for n in classes)
        )
        argmax = F.array_position("_totals", F.array_max("_totals")) - 1
        return scored.withColumn("_totals", totals).select(
            *df.columns, argmax.alias(output_col)
        )
