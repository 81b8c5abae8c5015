"""Unsupervised clustering of sensor readings."""

from collections.abc import Sequence
from itertools import product

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.numbers import null_to_zero
from flintmill.functions.statistics import has_multiple_values
from flintmill.ml.clustering import (
    assign_to_clusters,
    get_gaussian_components,
    fit_bisections,
    with_memberships,
)
from flintmill.ml.training import SEED, checkpoint_examples
from flintmill.plans import job
from flintmill.plans.sensors.inputs import AXES, distinct_points
from flintmill.session import map_concurrently
from flintmill.sources.files import write_and_reopen
from flintmill.sources.literals import from_records
from flintmill.workspace import resolve_output_dir, materialize

# A mixture has converged once an iteration improves the per-point log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-4


@job
def sensor_cluster_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    ks: Sequence[int] = range(2, 9),
    max_iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit k-means and bisecting k-means for each k and report cluster cost and majority activity.

    Point counts by cluster and activity are written to `cluster_activities`.
    """
    readings, _ = checkpoint_examples(distinct_points(spark, data_dir, "activity"))
    stddevs = readings.agg(
        *(F.when(has_multiple_values(axis), F.stddev(axis)) for axis in AXES)
    ).first()
    scaled_axes = (
        F.col(axis) / std if std else F.lit(0.0) for axis, std in zip(AXES, stddevs)
    )
    points = readings.select("activity", F.array(*scaled_axes).alias("point"))
    points = points.withColumn("features", array_to_vector("point"))
    vectors = materialize(points.select("features"))

    # Every running fit caches its own copy of the points, so each method fits one k at a time.
    common_params = {"maxIter": max_iterations, "seed": SEED}
    sweeps = {
        "kmeans": lambda: [KMeans(k=k, **common_params).fit(vectors) for k in ks],
        "bisecting": lambda: fit_bisections(
            vectors, BisectingKMeans(**common_params), ks
        ),
    }
    models = sum(map_concurrently(spark, lambda sweep: sweep(), sweeps.values()), [])

    method, k = (
        F.lit(list(values))[F.col("model_no")] for values in zip(*product(sweeps, ks))
    )
    centroid = F.array(*(F.first(F.col("centre")[i]) for i in range(len(AXES))))
    cluster_cols = ["method", "k", "cluster_no", "centre"]
    activity_counts = write_and_reopen(
        assign_to_clusters(points, models, "point")
        .groupBy("model_no", "cluster_no", "activity")
        .agg(
            centroid.alias("centre"),
            F.count("*").alias("n"),
            F.sum("distance").alias("distance"),
        )
        .withColumns({"method": method, "k": k})
        .select(*cluster_cols, "activity", "n", "distance"),
        resolve_output_dir(spark, "sensor-clusters", output_dir)
        + "/cluster_activities",
    )
    label_count = F.when(F.isnotnull("activity"), F.col("n"))
    return activity_counts.groupBy(*cluster_cols).agg(
        F.sum("n").alias("n_points"),
        F.sum("distance").alias("cost"),
        F.min_by("activity", F.struct(-null_to_zero(label_count), "activity")).alias(
            "majority_activity"
        ),
        null_to_zero(F.max(label_count)).alias("majority_count"),
    )


@job
def sensor_gaussian_mixture(
    spark: SparkSession, data_dir: str, *, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Fit a Gaussian mixture to the readings and return its components.

    Each point's component memberships are written to `memberships`.
    """
    readings, n_points = checkpoint_examples(distinct_points(spark, data_dir))
    points = readings.select(array_to_vector(F.array(*AXES)).alias("features"))
    mixture = get_gaussian_components(
        GaussianMixture(k=k, tol=_CONVERGENCE_TOLERANCE * n_points, seed=SEED).fit(
            points
        )
    )
    memberships = write_and_reopen(
        with_memberships(readings, mixture, AXES).drop(*AXES),
        resolve_output_dir(spark, "sensor-mixture", output_dir) + "/memberships",
    )
    components = from_records(
        spark,
        [
            (
                i,
                component.weight,
                component.mean.tolist(),
                component.covariance.ravel().tolist(),
            )
            for i, component in enumerate(mixture)
        ],
        "component int, weight double, mean array<double>, covariance array<double>",
    )
    component_sizes = memberships.groupBy("component").agg(
        F.count("*").alias("n_points")
    )
    return components.join(component_sizes, "component", "left").fillna({"n_points": 0})
