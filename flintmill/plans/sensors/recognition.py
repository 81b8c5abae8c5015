"""Activity classification from the three sensor axes."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.vectors import (
    all_finite,
    polynomial_terms,
    unit_vector,
    weighted,
)
from flintmill.ml import classification, trees
from flintmill.ml.classification import class_index, class_name, get_classes
from flintmill.ml.metrics import accuracy, confusion_matrix
from flintmill.ml.neural import Network
from flintmill.ml.training import SEED, held_out, checkpoint_examples
from flintmill.plans import job
from flintmill.plans.sensors.inputs import AXES, READINGS, distinct_points
from flintmill.session import map_concurrently
from flintmill.sources.reports import write_report
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sources import stream_table
from flintmill.workspace import resolve_output_dir, materialize, store_table

_IDENTITY = ("reading_id", "activity", "is_test")


def _axes_to_features() -> VectorAssembler:
    return VectorAssembler(inputCols=list(AXES), outputCol="features")


def _load_labelled_readings(
    spark: SparkSession, data_dir: str, test_share: float
) -> tuple[DataFrame, list[str]]:
    """Return labelled readings with `is_test`, `features` and `label`, and the training classes."""
    readings = distinct_points(spark, data_dir, "activity").filter(
        F.isnotnull("activity")
    )
    split_readings = readings.withColumn(
        "is_test", held_out(["reading_id"], test_share)
    )
    df, _ = checkpoint_examples(split_readings, ~F.col("is_test"))
    classes = get_classes(df.filter("NOT is_test"), "activity")
    labelled_df = df.withColumn("label", class_index(classes, "activity"))
    return _axes_to_features().transform(labelled_df), classes


@job
def sensor_vector_expansion(
    spark: SparkSession, data_dir: str, *, weights: Sequence[float] = (10, 15, 20)
) -> DataFrame:
    """Build weighted, L1-normalised and degree-2 polynomial features from each reading's axes."""
    return distinct_points(spark, data_dir).select(
        "reading_id",
        weighted(AXES, weights).alias("weighted"),
        unit_vector(AXES, p=1).alias("unit_l1"),
        polynomial_terms(AXES, degree=2).alias("polynomial"),
    )


@job
def activity_tree_classifiers(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 20,
    min_leaf_share: float = 0.0,
    n_boosted_trees: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict activities with a decision tree and a random forest, and stair climbing with GBTs.

    `min_leaf_share` is the minimum fraction of training examples per leaf. A value above 0
    prevents deep trees from growing with the dataset and overfitting to noise.
    """
    df, classes = _load_labelled_readings(spark, data_dir, test_share=0.2)
    on_stairs = F.col("activity").contains("stairs")
    tree_params = {
        "maxDepth": max_depth,
        "minWeightFractionPerNode": min_leaf_share,
        "seed": SEED,
    }
    tree = DecisionTreeClassifier(**tree_params)
    forest = RandomForestClassifier(**tree_params)
    gbt = GBTClassifier(labelCol="stairs", maxIter=n_boosted_trees, seed=SEED)

    df = df.withColumns(
        trees.fit_quantile_bins(df.filter("NOT is_test"), AXES, tree.getMaxBins())
    )
    df = store_table(df.select(*_IDENTITY, *AXES, "label"))
    train_df = df.filter("NOT is_test").withColumn("stairs", on_stairs.cast("double"))
    agg_df, n_agg_rows = trees.aggregate_examples(
        train_df, "reading_id", AXES, ["label", "stairs"], forest.getNumTrees()
    )
    for estimator in (tree, forest, gbt):
        # Spark samples maxBins squared rows for split thresholds; raise maxBins to find them all.
        estimator.setWeightCol("count").setMaxBins(
            estimator.getMaxBins() + math.isqrt(n_agg_rows)
        )
    fit_fns = {
        "tree": tree.fit,
        "boosted": gbt.fit,
        "forest": lambda examples: trees.Forest.fit(examples, forest),
    }
    models = dict(
        zip(fit_fns, map_concurrently(spark, lambda fit: fit(agg_df), fit_fns.values()))
    )

    bins_df = (
        df.select(*AXES)
        .distinct()
        .withColumn("features", trees.to_feature_vector(AXES))
    )
    for name in ("tree", "boosted"):
        models[name].setPredictionCol(name).setRawPredictionCol("").setProbabilityCol(
            ""
        )
        bins_df = models[name].transform(bins_df)
    bins_df = materialize(models["forest"].predict(bins_df, "forest").drop("features"))
    predictions = df.join(F.broadcast(bins_df), list(AXES)).select(
        *_IDENTITY,
        class_name(classes, "tree").alias("tree_activity"),
        class_name(classes, "forest").alias("forest_activity"),
        (F.col("boosted") == 1).alias("boosted_stairs"),
    )

    test_metrics = predictions.filter("is_test").agg(
        accuracy("activity", "tree_activity").alias("tree"),
        accuracy("activity", "forest_activity").alias("forest"),
        accuracy(on_stairs, "boosted_stairs").alias("boosted"),
    )
    write_report(
        spark,
        resolve_output_dir(spark, "activity-trees", output_dir),
        test_accuracy=test_metrics.first().asDict(),
        forest_importances=dict(zip(AXES, models["forest"].importances())),
    )
    return predictions


@job
def activity_one_vs_rest(
    spark: SparkSession,
    data_dir: str,
    *,
    strength: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict activities with one-vs-rest logistic regression."""
    df, classes = _load_labelled_readings(spark, data_dir, test_share=0.2)
    estimator = LogisticRegression(regParam=strength)
    models = classification.fit_one_vs_rest(
        df.filter("NOT is_test"), "activity", estimator
    )
    predicted_class = classification.most_confident_class(models, AXES).alias(
        "predicted"
    )
    predictions = df.select(*_IDENTITY, predicted_class)

    matrix = confusion_matrix(
        predictions.filter("is_test"), "activity", "predicted", classes
    )
    cells = [cell.asDict() for cell in sorted(matrix.collect())]
    write_report(
        spark,
        resolve_output_dir(spark, "activity-linear", output_dir),
        test_confusion=cells,
    )
    return predictions


@job
def activity_neural_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    hidden_layers: Sequence[int] = (200, 200, 200),
    max_iterations: int = 50,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Predict activities with a feed-forward neural network, including confidence scores."""
    df, classes = _load_labelled_readings(spark, data_dir, test_share=0.25)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    df = scaler.fit(df.filter("NOT is_test")).transform(df)
    df = df.select(*_IDENTITY, "label", vector_to_array("scaled").alias("inputs"))
    layer_sizes = [len(AXES), *hidden_layers, len(classes)]
    network = Network.fit(
        df.filter("NOT is_test"), layer_sizes, max_iterations, tolerance
    )
    confidence = F.array_max("probabilities")
    return df.withColumn("probabilities", network.probabilities("inputs")).select(
        *_IDENTITY,
        class_name(classes, F.array_position("probabilities", confidence) - 1).alias(
            "predicted"
        ),
        confidence.alias("confidence"),
    )


def score_readings(
    stream: DataFrame, model_path: str, sink_path: str, run: StreamRun
) -> DataFrame:
    """Score streaming readings with finite axes using a saved model and append the predictions."""
    predictions = PipelineModel.load(model_path).transform(
        stream.filter(all_finite(AXES))
    )
    return run.append_to(
        predictions.select("reading_id", "activity", "predicted"), sink_path
    )


@job
def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a decision tree, then use it to score the sensor stream."""
    job_dir = resolve_output_dir(spark, "live-scoring", output_dir)
    train_df, classes = _load_labelled_readings(spark, data_dir, test_share=0)
    tree = DecisionTreeClassifier(maxDepth=max_depth, seed=SEED).fit(train_df)
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    PipelineModel([_axes_to_features(), tree, decoder]).write().overwrite().save(
        f"{job_dir}/model"
    )

    stream = stream_table(spark, data_dir, READINGS)
    run = StreamRun(f"{job_dir}/checkpoint")
    return score_readings(stream, f"{job_dir}/model", f"{job_dir}/predictions", run)
