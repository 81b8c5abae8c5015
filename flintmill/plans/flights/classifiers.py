"""Classifiers that predict whether a flight arrives late."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.ml.metrics import score_curves
from flintmill.ml.training import FeatureEncoder, held_out, checkpoint_examples, tune
from flintmill.plans import job
from flintmill.plans.flights.inputs import DELAY_FEATURES, predictable_flights
from flintmill.sources.literals import from_records
from flintmill.sources.reports import write_report
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir

L2_STRENGTHS = (0.0001, 0.001, 0.005, 0.01, 0.05, 0.1, 0.5)


def _labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = predictable_flights(read_table(spark, data_dir, "flights"))
    return flights.withColumn("label", (F.col("arr_delay") > 0).cast("int"))


@job
def delay_logistic_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    strength: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict late-arrival probability with logistic regression, including unlabelled flights."""
    has_label = F.isnotnull("label")
    is_train = has_label & ~F.col("is_test")
    flights = _labelled_flights(spark, data_dir)
    examples, _ = checkpoint_examples(
        flights.withColumn("is_test", has_label & held_out(["flight_id"], 0.2)),
        is_train,
    )
    encoder = FeatureEncoder.fit(examples.filter(is_train), DELAY_FEATURES)
    model = encoder.then_fit(
        LogisticRegression(regParam=strength), examples.filter(is_train)
    )
    late_probability = vector_to_array("probability")[1]
    predictions = model.transform(examples).select(
        "flight_id",
        "label",
        "is_test",
        late_probability.alias("probability"),
        (late_probability > 0.5).cast("int").alias("prediction"),
    )

    curves = score_curves(
        predictions.filter("is_test"), "probability", F.col("label") == 1
    )
    auc_roc, auc_pr = curves.agg(F.max("auc_roc"), F.max("auc_pr")).first()
    write_report(
        spark,
        resolve_output_dir(spark, "late-arrival-model", output_dir),
        coefficients=encoder.by_slot(model.stages[-1].coefficients.toArray()),
        intercept=model.stages[-1].intercept,
        test_auc_roc=auc_roc,
        test_auc_pr=auc_pr,
    )
    return predictions


@job
def delay_classifier_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    strengths: Sequence[float] = L2_STRENGTHS,
    n_folds: int | None = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate the late-arrival classifier and return its ROC AUC per L2 strength.

    The best model is refitted on all labelled flights and saved to the `model` subdirectory.
    If `n_folds` is None, a single 75/25 train-validation split is used.
    """
    examples, n_flights = checkpoint_examples(
        _labelled_flights(spark, data_dir).filter(F.isnotnull("label"))
    )
    encoder_model = FeatureEncoder.fit(examples, DELAY_FEATURES).model
    encoded = encoder_model.transform(examples).select("flight_id", "label", "features")
    strengths, evaluator = sorted(strengths), BinaryClassificationEvaluator(numBins=0)
    aucs, best_model = tune(
        encoded,
        "flight_id",
        LogisticRegression(),
        "regParam",
        strengths,
        evaluator,
        n_folds,
    )
    path = resolve_output_dir(spark, "late-arrival-tuning", output_dir) + "/model"
    PipelineModel([*encoder_model.stages, best_model]).write().overwrite().save(path)

    best_strength = strengths[aucs.index(max(aucs))]
    return from_records(
        spark,
        [
            (strength, n_flights, auc, strength == best_strength)
            for strength, auc in zip(strengths, aucs)
        ],
        "reg_param decimal(5,4), n_flights bigint, mean_auc double, is_best boolean",
    )
