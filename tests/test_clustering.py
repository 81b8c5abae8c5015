"""Tests for reusing bisecting k-means splits across values of k."""

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from flintmill.ml.clustering import fit_bisections
from flintmill.workspace import materialize


@pytest.mark.parametrize(
    "point", ["sin(id), cos(3 * id)", "double(id % 3), 1D", "1D, 1D"]
)
def test_fit_bisections_reproduces_seven_models_with_three_fits(
    spark, monkeypatch, point
):
    features = array_to_vector(F.expr(f"array({point})")).alias("features")
    points_df = materialize(spark.range(200, numPartitions=1).select(features))
    estimator = BisectingKMeans(maxIter=2, seed=1)
    k_values = range(2, 9)
    expected_models = [estimator.copy().setK(k).fit(points_df) for k in k_values]
    fitted_k_values = []
    original_fit = BisectingKMeans.fit

    def spy_fit(self, df):
        fitted_k_values.append(self.getK())
        return original_fit(self, df)

    monkeypatch.setattr(BisectingKMeans, "fit", spy_fit)
    for pruned, expected in zip(
        fit_bisections(points_df, estimator, k_values), expected_models, strict=True
    ):
        assert np.array_equal(pruned.clusterCenters(), expected.clusterCenters())
        assert (
            pruned.transform(points_df).collect()
            == expected.transform(points_df).collect()
        )
    assert fitted_k_values == [8, 7, 3]
