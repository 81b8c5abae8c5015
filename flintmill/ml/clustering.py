"""Helpers for preparing points for clustering and applying fitted clustering models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Model
from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    GaussianMixtureModel,
    KMeansModel,
)
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flintmill.functions.columns import evaluate_once
from flintmill.functions.vectors import squared_distance
from flintmill.sources.literals import from_records
from flintmill.workspace import resolve_output_dir

# Keeps the density finite when a component has zero variance along an axis.
_MIN_VARIANCE = 1e-12


class PrunedBisection(Model, HasPredictionCol):
    """A bisecting k-means model pruned to at most `k` clusters by dropping its later splits."""

    def __init__(self, model: BisectingKMeansModel, nodes: Mapping[int, Row], k: int):
        super().__init__()

        def get_leaves(node: int, splits: Sequence[int]) -> list[int]:
            if node not in splits:
                return [node]
            return [
                leaf
                for child in nodes[node].children
                for leaf in get_leaves(child, splits)
            ]

        internal = [node for node in nodes if nodes[node].children]
        [root] = nodes.keys() - {
            child for node in internal for child in nodes[node].children
        }
        level, split_order = [root], []
        while level := sorted(
            (n for n in level if n in internal), key=lambda n: -nodes[n].size
        ):
            split_order += level
            level = [child for node in level for child in nodes[node].children]
        clusters = get_leaves(root, split_order[: k - 1])
        labels = {
            leaf: n
            for n, node in enumerate(clusters)
            for leaf in get_leaves(node, internal)
        }
        self._model = model
        self._centres = [nodes[node].center.toArray() for node in clusters]
        self._cluster_of_leaf = [labels[leaf] for leaf in sorted(labels)]

    def clusterCenters(self) -> list[np.ndarray]:
        return self._centres

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getPredictionCol()
        predictions = self._model.setPredictionCol(output_col).transform(dataset)
        return predictions.withColumn(
            output_col, F.lit(self._cluster_of_leaf)[F.col(output_col)]
        )


def fit_bisections(
    points: DataFrame, estimator: BisectingKMeans, k_values: Sequence[int]
) -> list[PrunedBisection]:
    """Return a bisecting k-means model for each k, reusing shared splits instead of refitting.

    Clusters are split level by level, largest first if the last level is incomplete. One fitted
    tree therefore contains the models for all complete levels, and for fewer splits on the last.
    """
    spark, models = points.sparkSession, {}
    while missing := set(k_values) - models.keys():
        max_k, path = max(missing), resolve_output_dir(spark, "bisection")
        model = estimator.copy().setK(max_k).fit(points)
        # Internal tree nodes are only exposed in the saved model.
        model.write().save(path)
        nodes = {
            row["index"]: row
            for row in spark.read.parquet(f"{path}/data/data").collect()
        }
        for k in missing:
            if k > 1 and (k.bit_count() == 1 or k.bit_length() == max_k.bit_length()):
                models[k] = PrunedBisection(model, nodes, k)
    return [models[k] for k in k_values]


def assign_to_clusters(
    points: DataFrame,
    models: list[KMeansModel | BisectingKMeansModel | PrunedBisection],
    point_col: str,
) -> DataFrame:
    """Return `model_no`, `cluster_no`, `centre` and squared `distance` for each point and model.

    `points` must have the models' `features` vector, and the same values as an array, `point_col`.
    """
    assigned = points
    for n, model in enumerate(models):
        assigned = model.setPredictionCol(f"_cluster_{n}").transform(assigned)
    centres = [
        (n, cluster_no, centre.tolist())
        for n, model in enumerate(models)
        for cluster_no, centre in enumerate(model.clusterCenters())
    ]
    schema = "model_no int, cluster_no int, centre array<double>"
    clusters = F.array(*(f"_cluster_{n}" for n in range(len(models))))
    return (
        assigned.select(
            *points.columns, F.posexplode(clusters).alias("model_no", "cluster_no")
        )
        .join(
            F.broadcast(from_records(points.sparkSession, centres, schema)),
            ["model_no", "cluster_no"],
        )
        .withColumn(
            "distance", squared_distance(point_col, "centre", len(centres[0][2]))
        )
    )


@dataclass(frozen=True)
class Gaussian:
    """One component of a Gaussian mixture."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray

    def log_score(self, feature_cols: Sequence[str]) -> Column:
        """Return log(weight * density), up to a constant shared by all components."""
        variances, axes = np.linalg.eigh(self.covariance)
        variances = np.maximum(variances, _MIN_VARIANCE)
        deviations = [
            F.col(name) - mean for name, mean in zip(feature_cols, self.mean.tolist())
        ]
        whitened = (
            sum(deviation * factor for deviation, factor in zip(deviations, axis))
            for axis in (axes / np.sqrt(variances)).T.tolist()
        )
        score_at_mean = float(np.log(self.weight) - np.log(variances).sum() / 2)
        return score_at_mean - sum(offset**2 for offset in whitened) / 2


def get_gaussian_components(model: GaussianMixtureModel) -> list[Gaussian]:
    """Return the components of a fitted Gaussian mixture, in order."""
    return [
        Gaussian(weight, mean.toArray(), covariance.toArray())
        for weight, (mean, covariance) in zip(
            model.weights, model.gaussiansDF.collect()
        )
    ]


def with_memberships(
    points: DataFrame, components: Sequence[Gaussian], feature_cols: Sequence[str]
) -> DataFrame:
    """Add each point's most likely `component` and its membership `probabilities`.

    Computed in log space. The model's own `transform` is not, so it assigns equal probabilities
    to a point that is far from every component.
    """
    max_score = F.array_max("_scores")
    exp_scores = [
        F.exp(F.col("_scores")[n] - max_score) for n in range(len(components))
    ]
    scores = F.array(*(component.log_score(feature_cols) for component in components))
    return points.withColumn("_scores", evaluate_once(scores)).select(
        *points.columns,
        (F.array_position("_scores", max_score) - 1).cast("int").alias("component"),
        F.array(*(exp_score / sum(exp_scores) for exp_score in exp_scores)).alias(
            "probabilities"
        ),
    )
