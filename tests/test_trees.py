"""Tests for decision trees trained on aggregated examples."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from flintmill.ml.trees import aggregate_examples
from flintmill.plans.sensors.recognition import activity_tree_classifiers
from flintmill.sources.files import write_files
from flintmill.sources.tables import table_path


def test_aggregating_training_examples_preserves_tree_predictions(
    spark, tmp_path, monkeypatch
):
    axis_exprs = "sin(id) AS x", "double(id % 2) AS y", "0D AS z"
    activity_expr = (
        "if(sin(id) + id % 2 + cos(7 * id) > 1, 'stairsup', 'sit') AS activity"
    )
    readings_df = spark.range(4_000).selectExpr(
        "id AS reading_id", *axis_exprs, activity_expr
    )
    write_files(readings_df, table_path(tmp_path, "activity_readings"))
    training_sets = []
    original_fit = DecisionTreeClassifier.fit

    def spy_fit(estimator, train_df):
        training_sets.append(train_df.collect())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", spy_fit)
    scored_df = activity_tree_classifiers(
        spark, str(tmp_path), max_depth=4, n_boosted_trees=1
    )
    [aggregated_rows] = training_sets
    assert len(aggregated_rows) <= 32 * 2 * 2
    assert (
        sum(row["count"] for row in aggregated_rows)
        == scored_df.filter("NOT is_test").count()
    )

    df = scored_df.join(readings_df.drop("activity"), "reading_id")
    df = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(df)
    df = df.selectExpr("*", "double(activity = 'stairsup') AS label")
    baseline_df = (
        DecisionTreeClassifier(maxDepth=4).fit(df.filter("NOT is_test")).transform(df)
    )
    assert (
        baseline_df.filter("(prediction = 1) = (tree_activity = 'stairsup')").count()
        == 4_000
    )


def test_bootstrap_samples_original_examples_instead_of_aggregated_rows(spark):
    df = spark.range(10_000).selectExpr("id", "0 AS x", "0 AS label")
    aggregated_df, n_aggregated = aggregate_examples(
        df, "id", ["x"], ["label"], n_resamples=3
    )
    bootstrap_counts = aggregated_df.first().resampled
    assert n_aggregated == 1 and len(np.unique(bootstrap_counts)) == 3
    assert bootstrap_counts == pytest.approx([10_000] * 3, rel=0.04)
